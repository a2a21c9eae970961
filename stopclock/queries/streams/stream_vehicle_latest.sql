-- uses: vehicle_records
SELECT vehicle_id, record_id, run_ts, vehicle_timestamp, latitude, longitude, trip_id, route_id, stop_id
FROM vehicle_records
WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY vehicle_timestamp DESC, record_id DESC) = 1
