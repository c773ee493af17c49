-- One row per valid reading element of each distinct (station, fetch) payload.
WITH p AS (
  SELECT DISTINCT ON (station_id, fetched_at) station_id, fetched_at,
         CAST(json_extract(try_cast(payload AS JSON), '$.observations.data') AS JSON[]) AS data
  FROM weather_payloads
),
e AS (
  SELECT station_id, fetched_at, unnest(data) AS el, generate_subscripts(data, 1) - 1 AS element_idx
  FROM p WHERE data IS NOT NULL
),
v AS (
  SELECT fetched_at, element_idx::INTEGER AS element_idx, station_id,
         json_extract_string(el, '$.aifstime_utc') AS t,
         json_extract_string(el, '$.air_temp') AS air_temp,
         json_extract_string(el, '$.rain_trace') AS rain_trace,
         json_extract_string(el, '$.rel_hum') AS rel_hum,
         json_extract_string(el, '$.wind_spd_kmh') AS wind
  FROM e
)
SELECT fetched_at, element_idx, station_id,
       timezone('UTC', try_strptime(substr(t, 1, 14), '%Y%m%d%H%M%S')) AS observed_at,
       CASE WHEN regexp_full_match(air_temp, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(air_temp) AS DOUBLE) END AS air_temp_c,
       CASE WHEN regexp_full_match(rain_trace, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(rain_trace) AS DOUBLE) END AS rainfall_mm,
       CASE WHEN regexp_full_match(rel_hum, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(rel_hum) AS DOUBLE) END AS humidity_pct,
       CASE WHEN regexp_full_match(wind, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*') THEN TRY_CAST(trim(wind) AS DOUBLE) END AS wind_speed_kmh,
       'bom_IDQ60901' AS source
FROM v
WHERE length(t) >= 14 AND regexp_full_match(substr(t, 1, 14), '\d{14}')
  AND try_strptime(substr(t, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
