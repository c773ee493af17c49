-- Trips planned from 2 to 31 March 2026 by the newest timetable archive of each day.
WITH day AS (SELECT unnest(generate_series(DATE '2026-03-02', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS service_date),
force AS (SELECT service_date, (SELECT max(archive_date) FROM trips_txt WHERE archive_date <= service_date) AS archive_date FROM day),
flags AS (
  SELECT *, [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS days FROM calendar_txt
),
exception AS (
  SELECT f.service_date, f.archive_date, e.service_id, trim(e.exception_type) AS kind
  FROM force f JOIN calendar_dates_txt e ON e.archive_date = f.archive_date AND e.date = strftime(f.service_date, '%Y%m%d')
),
running AS (
  SELECT f.service_date, f.archive_date, c.service_id
  FROM force f JOIN flags c ON c.archive_date = f.archive_date
    AND strftime(f.service_date, '%Y%m%d') BETWEEN c.start_date AND c.end_date
    AND trim(c.days[isodow(f.service_date)], E' \t') = '1'
  WHERE NOT EXISTS (SELECT 1 FROM exception e WHERE e.service_date = f.service_date AND e.service_id = c.service_id AND e.kind IN ('1', '2'))
  UNION SELECT service_date, archive_date, service_id FROM exception WHERE kind = '1'
)
SELECT t.archive_date, t.trip_id, t.route_id, try_cast(nullif(trim(t.direction_id), '') AS SMALLINT) AS direction_id, r.service_date
FROM running r JOIN trips_txt t ON t.archive_date = r.archive_date AND t.service_id = r.service_id
