-- uses: vehicle_records, update_records, update_items
SELECT DISTINCT feed, record_id, missing_field, run_ts, entity_id
FROM (
    SELECT 'vehicle' AS feed, record_id, run_ts, entity_id, unnest([
        CASE WHEN xtr_timestamp IS NULL THEN 'header_timestamp' END,
        CASE WHEN trip_id IS NULL THEN 'trip_id' END,
        CASE WHEN route_id IS NULL THEN 'route_id' END,
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'position' END,
        CASE WHEN vehicle_timestamp IS NULL THEN 'timestamp' END,
        CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END]) AS missing_field
    FROM vehicle_records
    UNION ALL
    SELECT 'update', record_id, run_ts, entity_id, unnest([
        CASE WHEN xtr_timestamp IS NULL THEN 'header_timestamp' END,
        CASE WHEN trip_id IS NULL THEN 'trip_id' END,
        CASE WHEN route_id IS NULL THEN 'route_id' END])
    FROM update_records
    UNION ALL
    SELECT 'update', record_id, run_ts, entity_id, unnest([
        CASE WHEN stop_sequence IS NULL THEN 'stop_sequence' END,
        CASE WHEN stop_id IS NULL THEN 'stop_id' END])
    FROM update_items
)
WHERE missing_field IS NOT NULL
