-- uses: scan_routes_files, scan_stops_files, scan_trips_files
WITH listings AS (
    SELECT
        'routes' AS table_name, file_id, route_id AS id, ['type', 'short_name', 'long_name', 'color'] AS labels,
        [route_type::VARCHAR, route_short_name, route_long_name, route_color] AS texts
    FROM (FROM routes UNION ALL BY NAME FROM scan_routes_files)
    UNION ALL
    SELECT
        'stops', file_id, stop_id, ['parent_station', 'name', 'lat', 'lon', 'location_type'],
        [parent_station, stop_name, stop_lat::VARCHAR, stop_lon::VARCHAR, location_type::VARCHAR]
    FROM (FROM stops UNION ALL BY NAME FROM scan_stops_files) WHERE location_type IN (0, 1)
    UNION ALL
    SELECT
        'trips', file_id, trip_id, ['headsign', 'short_name', 'direction_id'],
        [trip_headsign, trip_short_name, direction_id::VARCHAR]
    FROM (FROM trips UNION ALL BY NAME FROM scan_trips_files)
), sides AS (
    SELECT
        table_name, id, labels,
        first([nullif(t, '') FOR t IN texts]) FILTER (file_id IS NULL) AS o,
        list(DISTINCT texts) FILTER (file_id IS NOT NULL) AS n
    FROM listings
    WHERE id IS NOT NULL AND (file_id IS NULL OR file_id IN (
        SELECT arg_max(file_id, download_date) FROM schedule_files GROUP BY dataset_id, file_name))
    GROUP BY table_name, id, labels
)
SELECT
    table_name, id,
    CASE
        WHEN len(n) > 1 THEN 'conflict' WHEN o IS NULL THEN 'inserted' WHEN n IS NULL THEN 'deleted'
        ELSE 'changed' END AS change,
    CASE WHEN change = 'changed'
        THEN array_to_string([labels[i] FOR i IN range(1, 6) IF o[i] IS DISTINCT FROM n[1][i]], ',')
    END AS changed_columns
FROM sides WHERE n IS DISTINCT FROM [o]
