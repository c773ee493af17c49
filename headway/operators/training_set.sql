-- Feature rows of the last 30 days with rainfall bucketed into a weather condition.
SELECT route_id, trip_id, stop_id, service_date, hour_of_day, day_of_week, rainfall_mm,
       CASE WHEN rainfall_mm IS NULL OR isnan(rainfall_mm) THEN 'unknown'
            WHEN rainfall_mm > 2.0 THEN 'heavy_rain'
            WHEN rainfall_mm > 0.2 THEN 'light_rain'
            ELSE 'clear' END AS weather_condition,
       delay_seconds
FROM @include(build_training_features)
WHERE observed_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
