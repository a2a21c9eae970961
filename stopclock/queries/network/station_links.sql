-- How many trips run directly from one station to another.
-- uses: station_calls
SELECT source, target, count(*) AS weight
FROM (
    SELECT station_id AS source, lead(station_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS target
    FROM station_calls
)
WHERE source <> target
GROUP BY ALL
