-- uses: feed_trip_updates, timetable_calls
SELECT
    run_ts, entity_id, record_id,
    make_timestamp(xtr_timestamp * 1000000) AS xtr_ts,
    trip_id, route_id, stop_id, stop_sequence, service_date,
    planned[1] AS scheduled_arrival_time, planned[2] AS scheduled_departure_time,
    make_timestamp(arrival_time * 1000000) AS real_arrival_time,
    make_timestamp(departure_time * 1000000) AS real_departure_time,
    arrival_time - epoch(planned[1])::BIGINT AS arrival_time_offset,
    departure_time - epoch(planned[2])::BIGINT AS departure_time_offset,
    CASE WHEN arrival_time_offset <= 120 THEN 0 WHEN arrival_time_offset <= 300 THEN 1
        WHEN arrival_time_offset > 300 THEN 9 ELSE -1 END AS arrival_on_time_status,
    CASE WHEN departure_time_offset <= 120 THEN 0 WHEN departure_time_offset <= 300 THEN 1
        WHEN departure_time_offset > 300 THEN 9 ELSE -1 END AS departure_on_time_status
FROM (
    SELECT
        u.*,
        (timezone('Europe/Paris', timezone('UTC', run_ts)) - INTERVAL 4 HOUR)::DATE AS service_date,
        -- Reckoned from an hour before, a wall time that occurs twice gives its earlier instant.
        [
            least(
                timezone('UTC', timezone('Europe/Paris', service_date + to_seconds(clock))),
                timezone('UTC', timezone('Europe/Paris', service_date + to_seconds(clock - 3600))) + INTERVAL 1 HOUR)
            FOR clock IN [arrival_seconds, departure_seconds]
        ] AS planned
    FROM feed_trip_updates u LEFT JOIN timetable_calls USING (trip_id, stop_id, stop_sequence)
)
