-- Per route over the 30 days before 2026-04-01 (no upper bound).
SELECT route_id,
       DATE '2026-03-02' AS window_start,
       DATE '2026-04-01' AS window_end,
       count(*)::INTEGER AS sample_count,
       avg(delay_seconds) AS avg_delay_seconds,
       quantile_cont(delay_seconds, 0.5) AS p50_delay_seconds,
       quantile_cont(delay_seconds, 0.9) AS p90_delay_seconds,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS refreshed_at
FROM @include(delay_observations)
WHERE observed_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
GROUP BY route_id
