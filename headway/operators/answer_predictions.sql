-- Bucket mean with five rows, else the route's 14-day mean at half confidence, else no data.
WITH obs AS (
  SELECT * FROM @include(delay_observations)
  WHERE observed_at >= TIMESTAMPTZ '2026-03-18 00:00:00+00'
),
b AS (
  SELECT route_id, stop_id, hour_of_day, day_of_week, count(*) AS n, avg(delay_seconds) AS mean,
         quantile_cont(delay_seconds, 0.5) AS p50, quantile_cont(delay_seconds, 0.9) AS p90
  FROM obs GROUP BY ALL
),
r AS (SELECT route_id, count(*) AS m, avg(delay_seconds) AS mean FROM obs GROUP BY route_id),
q AS (
  SELECT request_id, route_id, stop_id, at_time AS target_time,
         hour(at_time)::SMALLINT AS hour_of_day, isodow(at_time)::SMALLINT - 1 AS day_of_week
  FROM api_requests
  WHERE endpoint = 'predictions' AND route_id IS NOT NULL AND stop_id IS NOT NULL AND at_time IS NOT NULL
)
SELECT q.request_id, q.route_id, q.stop_id, q.target_time,
       CASE WHEN b.n >= 5 THEN round_even(round(b.mean, 6), 0)
            WHEN r.m > 0 THEN round_even(round(r.mean, 6), 0)
            ELSE 0 END::INTEGER AS predicted_delay_seconds,
       CASE WHEN b.n >= 5 THEN b.n WHEN r.m > 0 THEN r.m ELSE 0 END::INTEGER AS sample_size,
       CASE WHEN b.n >= 5 THEN least(1.0, 1.0 - exp(-b.n / 30.0))
            WHEN r.m > 0 THEN least(1.0, 1.0 - exp(-r.m / 30.0)) / 2.0
            ELSE 0.0 END AS confidence,
       CASE WHEN b.n >= 5 THEN 'bucket_mean' WHEN r.m > 0 THEN 'route_fallback' ELSE 'no_data' END AS method,
       CASE WHEN b.n >= 5 THEN round_even(round(b.p50, 6), 0)::INTEGER END AS p50_delay_seconds,
       CASE WHEN b.n >= 5 THEN round_even(round(b.p90, 6), 0)::INTEGER END AS p90_delay_seconds
FROM q
LEFT JOIN b USING (route_id, stop_id, hour_of_day, day_of_week)
LEFT JOIN r USING (route_id)
