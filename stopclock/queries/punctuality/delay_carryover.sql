-- uses: observed_stop_events, feed_vehicle_positions, run_dates
WITH journeys AS (
    SELECT
        service_date, trip_id,
        arg_min(scheduled_arrival_time, stop_sequence) AS planned_start,
        arg_max(scheduled_arrival_time, stop_sequence) AS planned_end,
        arg_min(arrival_time_offset, stop_sequence) AS starting_offset,
        arg_max(arrival_time_offset, stop_sequence) AS final_offset
    FROM observed_stop_events GROUP BY ALL
), vehicles AS (
    SELECT service_date, trip_id, last(vehicle_id ORDER BY run_ts, record_id) AS vehicle_id
    FROM feed_vehicle_positions JOIN run_dates USING (run_ts) GROUP BY ALL
)
SELECT
    service_date, trip_id, vehicle_id,
    lag(trip_id) OVER duty AS previous_trip_id,
    lag(final_offset) OVER duty AS incoming_offset,
    starting_offset,
    epoch(planned_start - lag(planned_end) OVER duty)::BIGINT AS planned_gap_seconds
FROM journeys JOIN vehicles USING (service_date, trip_id)
WINDOW duty AS (PARTITION BY service_date, vehicle_id ORDER BY planned_start, trip_id)
QUALIFY previous_trip_id IS NOT NULL
