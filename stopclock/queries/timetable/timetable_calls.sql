-- The distinct calls, with their valid times as seconds after midnight.
SELECT
    trip_id, stop_sequence, stop_id, arrival_time, departure_time,
    CASE WHEN regexp_full_match(arrival_time, '\d?\d:[0-5]\d:[0-5]\d')
        THEN a[1]::INT * 3600 + a[2]::INT * 60 + a[3]::INT END AS arrival_seconds,
    CASE WHEN regexp_full_match(departure_time, '\d?\d:[0-5]\d:[0-5]\d')
        THEN d[1]::INT * 3600 + d[2]::INT * 60 + d[3]::INT END AS departure_seconds
FROM (
    SELECT DISTINCT *, string_split(arrival_time, ':') AS a, string_split(departure_time, ':') AS d
    FROM stop_times
)
