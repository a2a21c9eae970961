-- The distinct rows of the vehicle feed, flat and unchecked.
SELECT DISTINCT
    record_id,
    timezone('UTC', run_ts) AS run_ts,
    timezone('UTC', received_at) AS received_at,
    (timezone('Europe/Paris', run_ts) - INTERVAL 4 HOUR)::DATE AS service_date,
    agency_id,
    entity_id,
    header_timestamp AS xtr_timestamp,
    f.vehicle.trip.trip_id AS trip_id,
    f.vehicle.trip.route_id AS route_id,
    f.vehicle.position.latitude AS latitude,
    f.vehicle.position.longitude AS longitude,
    f.vehicle.timestamp AS vehicle_timestamp,
    f.vehicle.stop_id AS stop_id,
    f.vehicle.vehicle.id AS vehicle_id
FROM vehicle_feed f
