-- uses: trip_update_delays
SELECT
    service_date, trip_id, stop_sequence, route_id, stop_id, run_ts,
    scheduled_arrival_time, scheduled_departure_time, real_arrival_time, real_departure_time,
    arrival_time_offset, departure_time_offset, arrival_on_time_status, departure_on_time_status
FROM trip_update_delays
WHERE arrival_time_offset IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY service_date, trip_id, stop_sequence ORDER BY run_ts DESC, record_id DESC) = 1
