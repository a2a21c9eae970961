-- uses: station_calls
WITH RECURSIVE reached (station_id, nb_rides) USING KEY (station_id) AS (
    SELECT coalesce(max(parent_station), '4271'), 0 FROM stops WHERE stop_id = '4271'
    UNION ALL
    SELECT DISTINCT alight.station_id, nb_rides + 1
    FROM reached
    JOIN station_calls board USING (station_id)
    JOIN station_calls alight ON alight.trip_id = board.trip_id AND alight.stop_sequence > board.stop_sequence
    WHERE alight.station_id NOT IN (SELECT station_id FROM recurring.reached)
)
SELECT * FROM reached
