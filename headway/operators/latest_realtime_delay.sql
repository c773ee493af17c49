-- Per (trip, stop): the newest update decides; departure delay first.
WITH h AS @include(flatten_trip_updates),
s AS @include(flatten_stop_time_updates),
j AS (
  SELECT h.trip_id, s.stop_id, h.recorded_at,
         coalesce(s.departure_delay_seconds, s.arrival_delay_seconds) AS delay_seconds,
         row_number() OVER (PARTITION BY h.trip_id, s.stop_id
                            ORDER BY h.recorded_at DESC, s.poll_seq DESC, s.entity_idx DESC, s.update_idx DESC) AS rn
  FROM s JOIN h USING (poll_seq, entity_idx)
  WHERE s.stop_id IS NOT NULL
)
SELECT trip_id, stop_id, recorded_at, delay_seconds::INTEGER AS delay_seconds FROM j WHERE rn = 1
