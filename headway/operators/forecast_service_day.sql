-- Every departure of 1 April 2026 with the delay that live predictions would give it.
WITH trip AS (SELECT trip_id, arg_max(route_id, archive_date) AS route_id, arg_max(service_id, archive_date) AS service_id FROM trips_txt GROUP BY trip_id),
calendar AS (
  SELECT service_id, arg_max(wednesday, archive_date) AS flag, arg_max(start_date, archive_date) AS first, arg_max(end_date, archive_date) AS last
  FROM calendar_txt GROUP BY service_id
),
exception AS (
  SELECT service_id, arg_max(trim(exception_type), archive_date) AS kind FROM calendar_dates_txt WHERE date = '20260401' GROUP BY service_id
),
running AS (
  SELECT service_id FROM calendar WHERE trim(flag, E' \t') = '1' AND '20260401' BETWEEN first AND last
    AND service_id NOT IN (SELECT service_id FROM exception)
  UNION SELECT service_id FROM exception WHERE kind = '1'
),
departure AS (
  SELECT s.trip_id, s.stop_sequence::INTEGER AS stop_sequence, t.route_id, s.stop_id,
         TIMESTAMPTZ '2026-04-01 00:00:00+00' + to_seconds(split_part(trim(departure_time), ':', 1)::BIGINT * 3600
           + split_part(trim(departure_time), ':', 2)::BIGINT * 60 + split_part(trim(departure_time), ':', 3)::BIGINT) AS due
  FROM stop_times_txt s JOIN trip t USING (trip_id)
  WHERE t.service_id IN (SELECT service_id FROM running) AND s.archive_date = (SELECT max(archive_date) FROM stop_times_txt)
    AND trim(arrival_time) <> '' AND trim(departure_time) <> ''
),
obs AS (SELECT * FROM @include(delay_observations) WHERE observed_at >= TIMESTAMPTZ '2026-03-18 00:00:00+00'),
b AS (SELECT route_id, stop_id, hour_of_day, day_of_week, count(*) AS n, avg(delay_seconds) AS mean FROM obs GROUP BY ALL),
r AS (SELECT route_id, count(*) AS m, avg(delay_seconds) AS mean FROM obs GROUP BY route_id),
predicted AS (
  SELECT d.*, CASE WHEN b.n >= 5 THEN round_even(round(b.mean, 6), 0) WHEN r.m > 0 THEN round_even(round(r.mean, 6), 0) ELSE 0 END::INTEGER AS delay,
         CASE WHEN b.n >= 5 THEN 'bucket_mean' WHEN r.m > 0 THEN 'route_fallback' ELSE 'no_data' END AS method,
         CASE WHEN b.n >= 5 THEN b.n ELSE coalesce(r.m, 0) END::INTEGER AS sample_size
  FROM departure d
  LEFT JOIN b ON b.route_id = d.route_id AND b.stop_id = d.stop_id AND b.hour_of_day = hour(d.due AT TIME ZONE 'UTC')
    AND b.day_of_week = isodow(d.due AT TIME ZONE 'UTC') - 1
  LEFT JOIN r ON r.route_id = d.route_id
)
SELECT trip_id, stop_sequence, route_id, stop_id, due AS scheduled_departure, delay AS predicted_delay_seconds,
       due + to_seconds(delay) AS predicted_departure, method, sample_size,
       least(1.0, 1.0 - exp(-sample_size / 30.0)) / CASE method WHEN 'route_fallback' THEN 2.0 ELSE 1.0 END AS confidence
FROM predicted
