-- uses: feed_vehicle_positions, feed_trip_updates
SELECT
    run_ts, p.entity_id, vehicle_id, trip_id, stop_id, stop_sequence, arrival_time, departure_time,
    u.xtr_timestamp - p.xtr_timestamp AS header_gap_seconds
FROM feed_vehicle_positions p LEFT JOIN feed_trip_updates u USING (run_ts, trip_id, stop_id)
QUALIFY row_number() OVER (PARTITION BY p.record_id ORDER BY stop_sequence, u.record_id DESC) = 1
