-- One row per element of each distinct entity's stop-time update list.
WITH f AS (SELECT DISTINCT ON (poll_seq, entity_idx) * FROM trip_feed WHERE trip_update IS NOT NULL),
u AS (
  SELECT poll_seq, entity_idx,
         unnest(trip_update.stop_time_update) AS u,
         generate_subscripts(trip_update.stop_time_update, 1) - 1 AS update_idx
  FROM f
)
SELECT poll_seq, entity_idx, update_idx::INTEGER AS update_idx,
       nullif(u.stop_id, '') AS stop_id,
       u.stop_sequence::INTEGER AS stop_sequence,
       CASE WHEN u.arrival IS NOT NULL THEN coalesce(u.arrival.delay, 0) END::INTEGER AS arrival_delay_seconds,
       to_timestamp(nullif(u.arrival."time", 0)) AS arrival_time,
       CASE WHEN u.departure IS NOT NULL THEN coalesce(u.departure.delay, 0) END::INTEGER AS departure_delay_seconds,
       to_timestamp(nullif(u.departure."time", 0)) AS departure_time,
       u.schedule_relationship::SMALLINT AS schedule_relationship
FROM u
