-- uses: update_items
SELECT
    run_ts, entity_id, record_id, trip_id, route_id, stop_id, stop_sequence, arrival_time,
    departure_time, xtr_timestamp
FROM update_items
WHERE xtr_timestamp IS NOT NULL AND trip_id IS NOT NULL AND route_id IS NOT NULL
    AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_ts, entity_id, stop_sequence ORDER BY record_id DESC, place DESC) = 1
