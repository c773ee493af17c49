-- One position per distinct feed position with a vehicle and a position.
SELECT poll_seq, entity_idx,
       coalesce(nullif(vehicle.vehicle.id, ''), id) AS vehicle_id,
       nullif(vehicle.trip.trip_id, '') AS trip_id,
       nullif(vehicle.trip.route_id, '') AS route_id,
       coalesce(to_timestamp(nullif(vehicle."timestamp", 0)), fetched_at) AS recorded_at,
       vehicle.position.latitude::DOUBLE AS lat,
       vehicle.position.longitude::DOUBLE AS lon,
       vehicle.position.bearing::DOUBLE AS bearing,
       vehicle.position.speed::DOUBLE AS speed,
       vehicle.current_status::SMALLINT AS status,
       vehicle.congestion_level::SMALLINT AS congestion_level,
       vehicle.current_stop_sequence::INTEGER AS stop_sequence,
       nullif(vehicle.stop_id, '') AS current_stop_id
FROM (SELECT DISTINCT ON (poll_seq, entity_idx) * FROM vehicle_feed)
WHERE vehicle IS NOT NULL AND vehicle.position IS NOT NULL
