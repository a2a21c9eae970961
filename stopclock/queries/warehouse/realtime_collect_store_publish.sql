-- uses: run_dates, feed_vehicle_positions, feed_trip_updates, vehicle_remaining_stops, storable_candidates
SELECT
    run_ts, service_date,
    count(*) FILTER (part = 'position') AS nb_positions,
    count(*) FILTER (part = 'update') AS nb_updates,
    count(*) FILTER (part = 'candidate') AS nb_candidates,
    nb_candidates - count(*) FILTER (part IN ('ignored', 'stored')) AS nb_rejected,
    count(*) FILTER (part = 'ignored') AS nb_ignored,
    count(*) FILTER (part = 'stored') AS nb_stored
FROM run_dates LEFT JOIN (
    SELECT run_ts, 'position' AS part FROM feed_vehicle_positions
    UNION ALL SELECT run_ts, 'update' FROM feed_trip_updates
    UNION ALL SELECT run_ts, 'candidate' FROM vehicle_remaining_stops
    UNION ALL SELECT run_ts, if(is_stored, 'stored', 'ignored') FROM storable_candidates
) USING (run_ts)
GROUP BY run_ts, service_date
