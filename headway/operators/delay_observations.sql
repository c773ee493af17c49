-- One observation per (trip, stop, service date): the last written candidate's
-- delay and time, the first written candidate's route.
WITH c AS @include(extract_delay_observations),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY trip_id, stop_id, service_date
                            ORDER BY poll_seq DESC, entity_idx DESC, update_idx DESC) AS newest,
         first_value(route_id) OVER (PARTITION BY trip_id, stop_id, service_date
                                     ORDER BY poll_seq, entity_idx, update_idx) AS first_route
  FROM c
)
SELECT first_route AS route_id, trip_id, stop_id, observed_at, service_date,
       hour_of_day, day_of_week, delay_seconds
FROM ranked WHERE newest = 1
