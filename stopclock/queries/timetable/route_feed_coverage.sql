-- uses: all_records
SELECT
    t.route_id, service_date,
    count(DISTINCT trip_id) AS nb_trips_seen,
    count(DISTINCT trip_id) FILTER (feed = 'vehicle') AS nb_with_positions,
    count(DISTINCT trip_id) FILTER (feed = 'update') AS nb_with_predictions,
    (nb_with_positions + nb_with_predictions - nb_trips_seen) / nullif(nb_with_positions, 0) AS predicted_share
FROM all_records JOIN trips t USING (trip_id)
GROUP BY t.route_id, service_date
