-- Per route, stop, hour and weekday over the 14 days before 2026-04-01.
SELECT route_id, stop_id, hour_of_day, day_of_week,
       count(*) AS sample_count,
       avg(delay_seconds) AS avg_delay_seconds,
       quantile_cont(delay_seconds, 0.5) AS p50_delay_seconds,
       quantile_cont(delay_seconds, 0.9) AS p90_delay_seconds
FROM @include(delay_observations)
WHERE observed_at >= TIMESTAMPTZ '2026-03-18 00:00:00+00'
GROUP BY route_id, stop_id, hour_of_day, day_of_week
