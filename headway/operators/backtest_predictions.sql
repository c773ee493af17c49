-- Errors of predicting each observation from what was fetched before its day, day by day.
WITH targets AS (SELECT *, (observed_at AT TIME ZONE 'UTC')::DATE AS day FROM @include(delay_observations)),
days AS (SELECT DISTINCT day, day::TIMESTAMP AT TIME ZONE 'UTC' AS midnight FROM targets),
fetched AS (SELECT DISTINCT poll_seq, entity_idx, fetched_at FROM trip_feed),
candidates AS (SELECT * FROM @include(extract_delay_observations) JOIN fetched USING (poll_seq, entity_idx)),
known AS (
  SELECT d.day, d.midnight, c.trip_id, c.stop_id, c.service_date,
         arg_min(c.route_id, (c.poll_seq, c.entity_idx, c.update_idx)) AS route_id,
         arg_max(struct_pack(t := c.observed_at, h := c.hour_of_day, w := c.day_of_week, d := c.delay_seconds),
                 (c.poll_seq, c.entity_idx, c.update_idx)) AS last
  FROM days d JOIN candidates c ON c.fetched_at < d.midnight
  GROUP BY ALL
),
history AS (SELECT * FROM known WHERE last.t >= midnight - INTERVAL 14 DAY),
b AS (
  SELECT day, route_id, stop_id, last.h AS hour_of_day, last.w AS day_of_week, count(*) AS n, avg(last.d) AS mean
  FROM history GROUP BY ALL
),
r AS (SELECT day, route_id, count(*) AS m, avg(last.d) AS mean FROM history GROUP BY ALL),
predicted AS (
  SELECT t.day, CASE WHEN b.n >= 5 THEN 'bucket_mean' WHEN r.m > 0 THEN 'route_fallback' ELSE 'no_data' END AS method,
         CASE WHEN b.n >= 5 THEN round_even(round(b.mean, 6), 0) WHEN r.m > 0 THEN round_even(round(r.mean, 6), 0)
              ELSE 0 END - t.delay_seconds AS error
  FROM targets t
  LEFT JOIN b USING (day, route_id, stop_id, hour_of_day, day_of_week)
  LEFT JOIN r USING (day, route_id)
)
SELECT day, method, count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM predicted GROUP BY day, method
