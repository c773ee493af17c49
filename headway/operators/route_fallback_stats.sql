-- Per route over the 14 days before 2026-04-01.
SELECT route_id, count(*) AS sample_count, avg(delay_seconds) AS avg_delay_seconds
FROM @include(delay_observations)
WHERE observed_at >= TIMESTAMPTZ '2026-03-18 00:00:00+00'
GROUP BY route_id
