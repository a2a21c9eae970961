-- uses: station_calls, service_days
WITH RECURSIVE running AS (
    SELECT c.* FROM station_calls c JOIN trips USING (trip_id) JOIN service_days USING (service_id)
    WHERE service_date = DATE '2025-10-21'
), reached AS (
    SELECT coalesce(max(parent_station), '4271') AS station_id, 25200 AS reached_at FROM stops WHERE stop_id = '4271'
    UNION
    SELECT alight.station_id, min(alight.arrival_seconds)
    FROM reached
    JOIN running board ON board.station_id = reached.station_id AND board.departure_seconds >= reached_at
    JOIN running alight ON alight.trip_id = board.trip_id AND alight.stop_sequence > board.stop_sequence
    WHERE alight.arrival_seconds >= board.departure_seconds
    GROUP BY alight.station_id
)
SELECT station_id, min(reached_at) AS arrival_seconds FROM reached GROUP BY station_id
