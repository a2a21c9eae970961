-- uses: timetable_calls
WITH entries AS (
    SELECT *, lag(clock) OVER (PARTITION BY trip_id ORDER BY stop_sequence, side) AS clock_before
    FROM (
        SELECT trip_id, stop_sequence, unnest([1, 2]) AS side, unnest([arrival_seconds, departure_seconds]) AS clock
        FROM timetable_calls
    )
    WHERE clock IS NOT NULL
), lists AS (
    SELECT
        trip_id, count(*) FILTER (clock < clock_before) AS nb_backwards,
        first(clock ORDER BY stop_sequence, side) AS first_seconds,
        last(clock ORDER BY stop_sequence, side) AS last_seconds
    FROM entries GROUP BY trip_id
), counts AS (
    SELECT
        trip_id, count(*) AS nb_calls,
        count(*) FILTER (concat(arrival_time, departure_time) = '') AS nb_untimed,
        count(*) FILTER (
            arrival_time <> '' AND arrival_seconds IS NULL OR departure_time <> '' AND departure_seconds IS NULL
        ) AS nb_malformed,
        count(*) FILTER (arrival_seconds >= 86400 OR departure_seconds >= 86400) AS nb_after_midnight
    FROM timetable_calls GROUP BY trip_id
)
SELECT counts.*, coalesce(nb_backwards, 0) AS nb_backwards, first_seconds, last_seconds
FROM counts LEFT JOIN lists USING (trip_id)
