-- uses: timetable_calls
SELECT source, missing_id, count(*) AS nb_rows
FROM (
    SELECT 'trips.route_id' AS source, route_id AS missing_id FROM trips ANTI JOIN routes USING (route_id)
    UNION ALL
    SELECT 'trips.service_id', service_id
    FROM trips ANTI JOIN calendar USING (service_id) ANTI JOIN calendar_dates USING (service_id)
    UNION ALL
    SELECT 'trips.shape_id', shape_id FROM trips ANTI JOIN shapes USING (shape_id)
    UNION ALL
    SELECT 'stop_times.trip_id', trip_id FROM timetable_calls ANTI JOIN trips USING (trip_id)
    UNION ALL
    SELECT 'stop_times.stop_id', stop_id FROM timetable_calls ANTI JOIN stops USING (stop_id)
    UNION ALL
    SELECT 'stops.parent_station', child.parent_station
    FROM stops child ANTI JOIN stops parent ON parent.stop_id = child.parent_station
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
