-- One feature row per observation of the 30 days before 2026-04-01.
WITH o AS (
  SELECT * FROM @include(delay_observations)
  WHERE observed_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
),
w AS @include(ingest_weather),
h AS @include(sync_public_holidays),
r AS @include(route_delay_stats),
wx AS (
  SELECT o.trip_id, o.stop_id, o.service_date,
         avg(w.air_temp_c) AS air_temp_c, avg(w.rainfall_mm) AS rainfall_mm, avg(w.humidity_pct) AS humidity_pct
  FROM o LEFT JOIN w
    ON w.observed_at BETWEEN o.observed_at - INTERVAL 90 MINUTE AND o.observed_at + INTERVAL 30 MINUTE
  GROUP BY ALL
)
SELECT o.route_id, o.trip_id, o.stop_id, o.observed_at, o.service_date, o.hour_of_day, o.day_of_week,
       o.day_of_week IN (5, 6) AS is_weekend,
       EXISTS (SELECT 1 FROM h WHERE h.date = o.service_date) AS is_public_holiday,
       month(o.service_date)::SMALLINT AS month,
       wx.air_temp_c, wx.rainfall_mm, wx.humidity_pct,
       r.avg_delay_seconds AS route_avg_delay_30d_s,
       r.p50_delay_seconds AS route_p50_delay_30d_s,
       r.p90_delay_seconds AS route_p90_delay_30d_s,
       o.delay_seconds,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS materialized_at
FROM o
JOIN wx USING (trip_id, stop_id, service_date)
LEFT JOIN r USING (route_id)
