-- The fact table without its serial number, which no statement can predict.
-- uses: storable_candidates
SELECT
    vehicle_id, xtr_ts, vehicle_ts, route_id, trip_id, current_stop_id, stop_id, current_stop_sequence,
    stop_sequence, service_date, COLUMNS('^(scheduled|real|arrival|departure)_'), latitude, longitude
FROM storable_candidates WHERE is_stored
