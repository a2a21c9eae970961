-- Every stop ahead against every rule of the fact table.
-- uses: vehicle_remaining_stops, dim_stop
UNPIVOT (
    SELECT
        record_id, run_ts, trip_id, current_stop_sequence, stop_sequence, service_date,
        scheduled_arrival_time IS NULL AS null_scheduled_arrival_time,
        scheduled_departure_time IS NULL AS null_scheduled_departure_time,
        stop_id IS NULL AS null_stop_id,
        route_id NOT IN (SELECT route_id FROM routes) AS fk_route_id,
        trip_id NOT IN (SELECT trip_id FROM trips) AS fk_trip_id,
        current_stop_id NOT IN (SELECT id FROM dim_stop) AS fk_current_stop_id,
        stop_id IS NOT NULL AND stop_id NOT IN (SELECT id FROM dim_stop) AS fk_stop_id
    FROM vehicle_remaining_stops
) ON COLUMNS('^(null|fk)_') INTO NAME rule_name VALUE is_broken
