WITH stations AS MATERIALIZED (
    SELECT * FROM stops
    WHERE parent_station IS NULL AND coalesce(location_type, 0) IN (0, 1)
        AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
)
SELECT
    a.stop_id AS station_a, b.stop_id AS station_b,
    2 * 6371000 * asin(sqrt(
        pow(sin(radians(b.stop_lat - a.stop_lat) / 2), 2)
        + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat)) * pow(sin(radians(b.stop_lon - a.stop_lon) / 2), 2)
    )) AS distance_m
FROM stations a JOIN stations b ON b.stop_lat BETWEEN a.stop_lat - 0.003 AND a.stop_lat + 0.003
WHERE a.stop_id < b.stop_id AND distance_m <= 300
