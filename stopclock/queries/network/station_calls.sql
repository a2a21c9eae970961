-- The calls that have a stop, with its station.
-- uses: timetable_calls
SELECT c.*, coalesce(parent_station, stop_id) AS station_id
FROM timetable_calls c LEFT JOIN stops USING (stop_id)
WHERE stop_id IS NOT NULL
