-- uses: feed_vehicle_positions, timetable_calls
SELECT * EXCLUDE (planned), planned[1] AS scheduled_arrival_time, planned[2] AS scheduled_departure_time
FROM (
    SELECT
        p.record_id, p.run_ts, p.vehicle_id,
        make_timestamp(p.xtr_timestamp * 1000000) AS xtr_ts,
        make_timestamp(p.vehicle_timestamp * 1000000) AS vehicle_ts,
        p.longitude, p.latitude, p.trip_id, p.route_id,
        here.stop_id AS current_stop_id, here.stop_sequence AS current_stop_sequence,
        ahead.stop_id, ahead.stop_sequence,
        (timezone('Europe/Paris', timezone('UTC', p.run_ts)) - INTERVAL 4 HOUR)::DATE AS service_date,
        -- Reckoned from an hour before, a wall time that occurs twice gives its earlier instant.
        [
            least(
                timezone('UTC', timezone('Europe/Paris', service_date + to_seconds(clock))),
                timezone('UTC', timezone('Europe/Paris', service_date + to_seconds(clock - 3600))) + INTERVAL 1 HOUR)
            FOR clock IN [ahead.arrival_seconds, ahead.departure_seconds]
        ] AS planned
    FROM feed_vehicle_positions p
    JOIN timetable_calls here ON here.trip_id = p.trip_id AND here.stop_id = p.stop_id
    JOIN timetable_calls ahead ON ahead.trip_id = p.trip_id AND ahead.stop_sequence >= here.stop_sequence
)
