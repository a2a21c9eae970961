-- uses: feed_vehicle_positions
SELECT
    record_id, run_ts, vehicle_id, route_id, trip_id, stop_id,
    CASE WHEN trip_id IN (SELECT trip_id FROM stop_times) THEN 'stop_not_on_trip' ELSE 'unknown_trip' END AS reason
FROM feed_vehicle_positions ANTI JOIN stop_times USING (trip_id, stop_id)
