-- Each arrival's gaps to the route's previous arrival at the same stop on the same day.
-- uses: observed_stop_events
SELECT
    route_id, stop_id,
    epoch(scheduled_arrival_time - lag(scheduled_arrival_time) OVER arrivals) AS planned_gap,
    epoch(real_arrival_time - lag(real_arrival_time) OVER arrivals) AS real_gap
FROM observed_stop_events
WINDOW arrivals AS (
    PARTITION BY service_date, route_id, stop_id ORDER BY scheduled_arrival_time, trip_id, stop_sequence)
QUALIFY planned_gap IS NOT NULL
