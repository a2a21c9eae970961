-- The stops ahead that break no rule of the fact table; `is_stored` marks the winner of each key.
-- uses: vehicle_with_updates, vehicle_without_updates, dim_stop
SELECT
    * REPLACE (CASE WHEN route_id IN (SELECT route_id FROM routes) THEN route_id ELSE 'Unknown' END AS route_id),
    row_number() OVER (
        PARTITION BY xtr_ts, vehicle_id, trip_id, current_stop_sequence, stop_sequence
        ORDER BY run_ts, record_id) = 1 AS is_stored
FROM (
    SELECT * FROM vehicle_with_updates
    UNION ALL
    SELECT *, scheduled_arrival_time, scheduled_departure_time, 0, 0, 0, 0 FROM vehicle_without_updates
)
WHERE scheduled_arrival_time IS NOT NULL AND scheduled_departure_time IS NOT NULL
    AND trip_id IN (SELECT trip_id FROM trips)
    AND stop_id IN (SELECT id FROM dim_stop) AND current_stop_id IN (SELECT id FROM dim_stop)
