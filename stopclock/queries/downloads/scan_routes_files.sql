-- uses: file_numbers
SELECT
    file_id, line_number, item['route_id'] AS route_id, item['agency_id'] AS agency_id,
    item['route_short_name'] AS route_short_name, item['route_long_name'] AS route_long_name,
    whole['route_type'] AS route_type, item['route_color'] AS route_color, item['route_text_color'] AS route_text_color
FROM file_numbers WHERE file_name = 'routes.txt'
