-- Planned connections of at most ten minutes between routes, and those that delays broke.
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
)
SELECT a.stop_id, a.route_id AS from_route_id, d.route_id AS to_route_id, count(*) AS planned_connections,
       count(a.delay + d.delay) AS observed_connections,
       count(*) FILTER (d.departure + d.delay < a.arrival + a.delay) AS missed_connections
FROM v a JOIN v d ON a.service_date = d.service_date AND a.stop_id = d.stop_id AND a.route_id <> d.route_id
  AND d.departure - a.arrival BETWEEN 0 AND 600
WHERE NOT a.begins AND NOT d.ends
GROUP BY ALL
