-- The number of calls of each trip, and its smallest and greatest valid time.
-- uses: timetable_calls
SELECT
    trip_id, count(*) AS nb_calls,
    least(min(arrival_seconds), min(departure_seconds)) AS starts,
    greatest(max(arrival_seconds), max(departure_seconds)) AS ends
FROM timetable_calls GROUP BY trip_id
