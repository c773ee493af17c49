-- Bucket percentiles and the 80 % interval for buckets of five or more rows.
WITH b AS (
  SELECT route_id, stop_id, hour_of_day, day_of_week,
         count(*) AS sample_count,
         quantile_cont(delay_seconds, 0.1) AS p10_delay_seconds,
         quantile_cont(delay_seconds, 0.5) AS p50_delay_seconds,
         quantile_cont(delay_seconds, 0.9) AS p90_delay_seconds
  FROM @include(delay_observations)
  WHERE observed_at >= TIMESTAMPTZ '2026-03-18 00:00:00+00'
  GROUP BY route_id, stop_id, hour_of_day, day_of_week
)
SELECT *,
       CASE WHEN sample_count >= 5 THEN round_even(round(p10_delay_seconds, 6), 0)::INTEGER END AS lower_seconds,
       CASE WHEN sample_count >= 5 THEN round_even(round(p90_delay_seconds, 6), 0)::INTEGER END AS upper_seconds,
       CASE WHEN sample_count >= 5 THEN 0.8::DOUBLE END AS level
FROM b
