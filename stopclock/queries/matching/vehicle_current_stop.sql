-- uses: feed_vehicle_positions, timetable_calls
SELECT record_id, run_ts, vehicle_id, trip_id, stop_id AS current_stop_id, stop_sequence AS current_stop_sequence
FROM feed_vehicle_positions JOIN timetable_calls USING (trip_id, stop_id)
