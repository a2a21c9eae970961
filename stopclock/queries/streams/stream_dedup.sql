-- uses: vehicle_records
SELECT DISTINCT xtr_timestamp, vehicle_id, vehicle_timestamp, trip_id, stop_id, latitude, longitude
FROM vehicle_records WHERE xtr_timestamp IS NOT NULL AND vehicle_id IS NOT NULL
