-- uses: vehicle_remaining_stops, vehicle_with_updates, vehicle_without_updates
SELECT
    run_ts,
    count(*) FILTER (part = 'all') AS nb_total,
    count(*) FILTER (part = 'with') AS nb_with_updates,
    count(*) FILTER (part = 'without') AS nb_without_updates,
    nb_total - nb_with_updates - nb_without_updates AS nb_lost
FROM (
    SELECT run_ts, 'all' AS part FROM vehicle_remaining_stops
    UNION ALL SELECT run_ts, 'with' FROM vehicle_with_updates
    UNION ALL SELECT run_ts, 'without' FROM vehicle_without_updates
)
GROUP BY run_ts
