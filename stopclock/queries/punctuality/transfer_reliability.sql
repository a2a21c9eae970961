-- uses: observed_stop_events
WITH visits AS (
    SELECT e.*, coalesce(parent_station, stop_id) AS station_id
    FROM observed_stop_events e LEFT JOIN stops USING (stop_id)
), connections AS (
    SELECT
        a.station_id, a.route_id,
        epoch(d.scheduled_departure_time - a.scheduled_arrival_time) AS planned_wait,
        epoch(d.real_departure_time - a.real_arrival_time) AS real_wait
    FROM visits a JOIN visits d ON d.station_id = a.station_id AND d.service_date = a.service_date
    WHERE d.route_id <> a.route_id AND real_wait IS NOT NULL AND planned_wait BETWEEN 120 AND 1800
    QUALIFY row_number() OVER (
        PARTITION BY a.service_date, a.trip_id, a.stop_sequence ORDER BY planned_wait, real_wait DESC) = 1
)
SELECT
    station_id, route_id, count(*) AS nb_connections, count(*) FILTER (real_wait < 120) AS nb_missed,
    avg(planned_wait) AS avg_planned_wait
FROM connections GROUP BY ALL
