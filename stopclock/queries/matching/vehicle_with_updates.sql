-- uses: vehicle_remaining_stops, trip_update_delays
SELECT
    v.*, u.real_arrival_time, u.real_departure_time, u.arrival_time_offset, u.departure_time_offset,
    u.arrival_on_time_status, u.departure_on_time_status
FROM vehicle_remaining_stops v JOIN trip_update_delays u USING (run_ts, trip_id, stop_id, stop_sequence)
WHERE v.scheduled_arrival_time IS NOT NULL AND v.scheduled_departure_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY v.record_id, v.current_stop_sequence, v.stop_sequence ORDER BY u.record_id DESC) = 1
