-- Rejected requests with the alphabetically first failing parameter, after defaults.
WITH d AS (
  SELECT request_id, endpoint, route_id, stop_id, trip_id, at_time, lat, lon,
         coalesce(radius_m, CASE WHEN endpoint = 'nearby' THEN 500 END) AS radius_m,
         coalesce(max_rows, CASE endpoint WHEN 'live_delays' THEN 200 WHEN 'stops' THEN 50
                                          WHEN 'nearby' THEN 25 WHEN 'departures' THEN 20
                                          WHEN 'vehicles' THEN 200 WHEN 'features' THEN 200 END) AS max_rows,
         coalesce(skip_rows, CASE WHEN endpoint = 'stops' THEN 0 END) AS skip_rows,
         coalesce(window_len, CASE endpoint WHEN 'live_delays' THEN 90 WHEN 'departures' THEN 60 END) AS window_len
  FROM api_requests
),
f AS (
  SELECT request_id, endpoint, list_filter([
    CASE WHEN endpoint IN ('predict', 'predictions', 'stop', 'departures') AND stop_id IS NULL THEN 'stop_id' END,
    CASE WHEN endpoint IN ('predict', 'predictions') AND route_id IS NULL THEN 'route_id' END,
    CASE WHEN endpoint = 'predictions' AND at_time IS NULL THEN 'at_time' END,
    CASE WHEN endpoint = 'trip' AND trip_id IS NULL THEN 'trip_id' END,
    CASE WHEN endpoint = 'departures' AND (window_len IS NULL OR window_len NOT BETWEEN 1 AND 240) THEN 'window_len' END,
    CASE WHEN endpoint = 'departures' AND (max_rows IS NULL OR max_rows NOT BETWEEN 1 AND 100) THEN 'max_rows' END,
    CASE WHEN endpoint = 'live_delays' AND (window_len IS NULL OR window_len NOT BETWEEN 10 AND 600) THEN 'window_len' END,
    CASE WHEN endpoint = 'live_delays' AND (max_rows IS NULL OR max_rows NOT BETWEEN 1 AND 1000) THEN 'max_rows' END,
    CASE WHEN endpoint = 'stops' AND (max_rows IS NULL OR max_rows NOT BETWEEN 1 AND 500) THEN 'max_rows' END,
    CASE WHEN endpoint = 'stops' AND (skip_rows IS NULL OR skip_rows < 0) THEN 'skip_rows' END,
    CASE WHEN endpoint = 'nearby' AND (lat IS NULL OR lat NOT BETWEEN -90 AND 90) THEN 'lat' END,
    CASE WHEN endpoint = 'nearby' AND (lon IS NULL OR lon NOT BETWEEN -180 AND 180) THEN 'lon' END,
    CASE WHEN endpoint = 'nearby' AND (radius_m IS NULL OR radius_m NOT BETWEEN 1 AND 10000) THEN 'radius_m' END,
    CASE WHEN endpoint = 'nearby' AND (max_rows IS NULL OR max_rows NOT BETWEEN 1 AND 100) THEN 'max_rows' END,
    CASE WHEN endpoint IN ('vehicles', 'features') AND (max_rows IS NULL OR max_rows NOT BETWEEN 1 AND 1000) THEN 'max_rows' END
  ], lambda x: x IS NOT NULL) AS bad
  FROM d
)
SELECT request_id, endpoint, list_min(bad) AS bad_param FROM f WHERE len(bad) > 0
