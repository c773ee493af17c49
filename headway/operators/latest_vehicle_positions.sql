-- Every row at each vehicle's greatest recorded_at (ties kept).
WITH p AS @include(ingest_vehicle_positions)
SELECT poll_seq, entity_idx, vehicle_id, trip_id, route_id, recorded_at, lat, lon, bearing, speed,
       status, stop_sequence, current_stop_id
FROM p
WHERE recorded_at = (SELECT max(recorded_at) FROM p p2 WHERE p2.vehicle_id = p.vehicle_id)
