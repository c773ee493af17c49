-- Upserts by date in fetch and entry order: the last entry per date wins.
WITH h AS @include(holiday_scan),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, entry_idx DESC) AS rn FROM h
)
SELECT date, name, subdivision, source FROM ranked WHERE rn = 1
