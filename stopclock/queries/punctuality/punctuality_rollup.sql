-- uses: observed_stop_events
SELECT
    CASE grouping(r.agency_id, e.route_id, t.direction_id)
        WHEN 0 THEN 'direction' WHEN 1 THEN 'route' WHEN 3 THEN 'agency' ELSE 'network' END AS "level",
    r.agency_id, e.route_id, t.direction_id,
    count(*) AS nb_events,
    count(DISTINCT (e.service_date, e.trip_id)) AS nb_journeys,
    avg(arrival_time_offset) AS avg_arrival_time_offset,
    avg((arrival_on_time_status = 0)::INT) AS on_time_share
FROM observed_stop_events e
LEFT JOIN routes r ON r.route_id = e.route_id
LEFT JOIN trips t ON t.trip_id = e.trip_id
GROUP BY ROLLUP (r.agency_id, e.route_id, t.direction_id)
HAVING count(*) > 0
