-- Stop updates with a delay (arrival first), a stop, a route and a start date.
WITH h AS @include(flatten_trip_updates),
s AS @include(flatten_stop_time_updates)
SELECT s.poll_seq, s.entity_idx, s.update_idx,
       h.route_id, h.trip_id, s.stop_id,
       h.recorded_at AS observed_at,
       h.start_date AS service_date,
       ((floor(epoch(h.recorded_at) / 3600))::BIGINT % 24)::SMALLINT AS hour_of_day,
       (((floor(epoch(h.recorded_at) / 86400))::BIGINT + 3) % 7)::SMALLINT AS day_of_week,
       coalesce(s.arrival_delay_seconds, s.departure_delay_seconds)::INTEGER AS delay_seconds
FROM s JOIN h USING (poll_seq, entity_idx)
WHERE coalesce(s.arrival_delay_seconds, s.departure_delay_seconds) IS NOT NULL
  AND s.stop_id IS NOT NULL AND h.route_id IS NOT NULL AND h.start_date IS NOT NULL
