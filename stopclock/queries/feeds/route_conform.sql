-- uses: all_records
SELECT
    a.route_id AS feed_route_id,
    coalesce(r.route_id, 'Unknown') AS route_id,
    count(*) FILTER (feed = 'vehicle') AS nb_vehicle_records,
    count(*) FILTER (feed = 'update') AS nb_update_records,
    min(run_ts) AS first_run_ts,
    max(run_ts) AS last_run_ts
FROM all_records a LEFT JOIN routes r ON r.route_id = a.route_id
WHERE a.route_id IS NOT NULL
GROUP BY a.route_id, r.route_id
