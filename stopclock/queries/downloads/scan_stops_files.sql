-- uses: file_numbers
SELECT
    file_id, line_number, item['stop_id'] AS stop_id, item['stop_code'] AS stop_code, item['stop_name'] AS stop_name,
    fractional['stop_lat'] AS stop_lat, fractional['stop_lon'] AS stop_lon, item['zone_id'] AS zone_id,
    whole['location_type'] AS location_type, item['parent_station'] AS parent_station,
    whole['wheelchair_boarding'] AS wheelchair_boarding
FROM file_numbers WHERE file_name = 'stops.txt'
