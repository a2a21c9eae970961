-- uses: timetable_calls
WITH placed AS (
    SELECT
        trip_id, stop_sequence, stop_id,
        coalesce(arrival_seconds, departure_seconds) AS arrives,
        coalesce(departure_seconds, arrival_seconds) AS leaves,
        row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS place
    FROM timetable_calls
), timed AS (
    SELECT * FROM placed WHERE arrives IS NOT NULL
), estimated AS (
    SELECT c.*, floor(p.leaves + (n.arrives - p.leaves) * (c.place - p.place) / (n.place - p.place))::INT AS estimate
    FROM placed c
    ASOF LEFT JOIN timed p ON p.trip_id = c.trip_id AND c.place > p.place
    ASOF LEFT JOIN timed n ON n.trip_id = c.trip_id AND c.place < n.place
)
SELECT
    trip_id, stop_sequence, stop_id,
    coalesce(arrives, estimate) AS arrival_seconds, coalesce(leaves, estimate) AS departure_seconds,
    CASE
        WHEN arrives IS NOT NULL THEN 'timetable' WHEN estimate IS NOT NULL THEN 'interpolated'
        ELSE 'unknown' END AS origin
FROM estimated
