SELECT
    route_id AS id, route_type AS type, route_short_name AS short_name, route_long_name AS long_name,
    route_color AS color
FROM routes WHERE route_id <> 'Unknown'
UNION ALL
SELECT 'Unknown', -1, 'Unknown', 'Unknown', '000000'
