-- Planned and actual time since the trip before, at each stop of a route.
WITH t AS (
  SELECT archive_date, trip_id, stop_id, stop_sequence::INTEGER AS place,
         split_part(trim(arrival_time), ':', 1)::BIGINT * 3600 + split_part(trim(arrival_time), ':', 2)::BIGINT * 60
           + split_part(trim(arrival_time), ':', 3)::BIGINT AS arrival,
         split_part(trim(departure_time), ':', 1)::BIGINT * 3600 + split_part(trim(departure_time), ':', 2)::BIGINT * 60
           + split_part(trim(departure_time), ':', 3)::BIGINT AS departure
  FROM stop_times_txt WHERE trim(arrival_time) <> '' AND trim(departure_time) <> ''
),
v AS (
  SELECT p.service_date, p.trip_id, p.route_id, p.direction_id, t.stop_id, t.arrival, t.departure, o.delay_seconds AS delay,
         t.place = (SELECT min(place) FROM t f WHERE f.archive_date = t.archive_date AND f.trip_id = t.trip_id) AS begins,
         t.place = (SELECT max(place) FROM t f WHERE f.archive_date = t.archive_date AND f.trip_id = t.trip_id) AS ends
  FROM @include(planned_trips) p JOIN t USING (archive_date, trip_id)
  LEFT JOIN @include(delay_observations) o ON o.trip_id = p.trip_id AND o.stop_id = t.stop_id AND o.service_date = p.service_date
  WHERE 1 = (SELECT count(*) FROM t f WHERE f.archive_date = t.archive_date AND f.trip_id = t.trip_id AND f.stop_id = t.stop_id)
),
h AS (
  SELECT route_id, stop_id,
         departure - lag(departure) OVER (PARTITION BY service_date, route_id, direction_id, stop_id ORDER BY departure, trip_id) AS planned,
         departure + delay - lag(departure + delay)
           OVER (PARTITION BY service_date, route_id, direction_id, stop_id ORDER BY departure + delay, trip_id) AS actual
  FROM v WHERE delay IS NOT NULL
)
SELECT route_id, stop_id, count(*) AS n, quantile_cont(planned, 0.5)::DOUBLE AS p50_planned_headway_seconds,
       quantile_cont(actual, 0.5)::DOUBLE AS p50_actual_headway_seconds, count(*) FILTER (actual < planned / 4.0) AS n_bunched
FROM h WHERE planned IS NOT NULL AND actual IS NOT NULL GROUP BY ALL
