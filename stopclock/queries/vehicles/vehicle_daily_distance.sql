-- uses: located_positions
WITH fixes AS (
    SELECT
        vehicle_id, vehicle_timestamp, latitude, longitude,
        (timezone('Europe/Paris', to_timestamp(vehicle_timestamp)) - INTERVAL 4 HOUR)::DATE AS service_date
    FROM located_positions
    QUALIFY record_id = max(record_id) OVER (PARTITION BY vehicle_id, vehicle_timestamp)
), legs AS (
    SELECT
        vehicle_id, service_date, vehicle_timestamp - lag(vehicle_timestamp) OVER w AS duration,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(latitude - lag(latitude) OVER w) / 2), 2)
            + cos(radians(lag(latitude) OVER w)) * cos(radians(latitude))
                * pow(sin(radians(longitude - lag(longitude) OVER w) / 2), 2))) AS metres
    FROM fixes WINDOW w AS (PARTITION BY vehicle_id, service_date ORDER BY vehicle_timestamp)
)
SELECT
    vehicle_id, service_date, count(*) AS nb_fixes, coalesce(sum(metres), 0) AS distance_m,
    max(metres / duration) * 3.6 AS max_speed_kmh
FROM legs GROUP BY ALL
