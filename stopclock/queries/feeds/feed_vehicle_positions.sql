-- uses: vehicle_records
SELECT
    run_ts, entity_id, record_id, trip_id, route_id, latitude, longitude, vehicle_timestamp,
    stop_id, vehicle_id, xtr_timestamp
FROM vehicle_records
WHERE xtr_timestamp IS NOT NULL AND trip_id IS NOT NULL AND route_id IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND vehicle_timestamp IS NOT NULL
    AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY run_ts, entity_id)
