-- One header per distinct feed position carrying a trip update.
SELECT poll_seq, entity_idx,
       coalesce(trip_update.trip.trip_id, '') AS trip_id,
       nullif(trip_update.trip.route_id, '') AS route_id,
       nullif(trip_update.vehicle.id, '') AS vehicle_id,
       coalesce(to_timestamp(nullif(trip_update."timestamp", 0)), fetched_at) AS recorded_at,
       try_strptime(nullif(trip_update.trip.start_date, ''), '%Y%m%d')::DATE AS start_date,
       trip_update.trip.schedule_relationship::SMALLINT AS schedule_relationship
FROM (SELECT DISTINCT ON (poll_seq, entity_idx) * FROM trip_feed)
WHERE trip_update IS NOT NULL
