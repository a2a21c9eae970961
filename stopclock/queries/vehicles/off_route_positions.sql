-- uses: located_positions
WITH segments AS (
    SELECT
        shape_id, shape_pt_lat AS lat1, shape_pt_lon AS lon1,
        lead(shape_pt_lat, 1, shape_pt_lat) OVER w AS lat2, lead(shape_pt_lon, 1, shape_pt_lon) OVER w AS lon2
    FROM shapes WINDOW w AS (PARTITION BY shape_id ORDER BY shape_pt_sequence)
), projected AS (
    SELECT
        record_id, run_ts, vehicle_id, trip_id, shape_id,
        (lon1 - longitude) * cos(radians(latitude)) AS x, lat1 - latitude AS y,
        (lon2 - lon1) * cos(radians(latitude)) AS dx, lat2 - lat1 AS dy,
        if(dx = 0 AND dy = 0, 0, least(greatest(-(x * dx + y * dy) / (dx * dx + dy * dy), 0), 1)) AS t
    FROM located_positions JOIN trips USING (trip_id) JOIN segments USING (shape_id)
)
SELECT
    record_id, run_ts, vehicle_id, trip_id, shape_id,
    min(sqrt(pow(x + t * dx, 2) + pow(y + t * dy, 2))) * 111195 AS distance_m
FROM projected GROUP BY ALL HAVING distance_m > 150
