-- The first reading (fetch time, then element order) per station and time.
WITH r AS @include(weather_scan),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, observed_at ORDER BY fetched_at, element_idx) AS rn
  FROM r
)
SELECT station_id, observed_at, air_temp_c, rainfall_mm, humidity_pct, wind_speed_kmh, source
FROM ranked WHERE rn = 1
