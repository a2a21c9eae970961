-- The columns that the records of both feeds share.
-- uses: vehicle_records, update_records
SELECT 'vehicle' AS feed, record_id, run_ts, service_date, xtr_timestamp, trip_id, route_id FROM vehicle_records
UNION ALL
SELECT 'update', record_id, run_ts, service_date, xtr_timestamp, trip_id, route_id FROM update_records
