-- uses: file_numbers
SELECT
    file_id, line_number, item['trip_id'] AS trip_id, item['route_id'] AS route_id, item['service_id'] AS service_id,
    item['trip_headsign'] AS trip_headsign, item['trip_short_name'] AS trip_short_name,
    whole['direction_id'] AS direction_id, item['shape_id'] AS shape_id,
    whole['wheelchair_accessible'] AS wheelchair_accessible, whole['bikes_allowed'] AS bikes_allowed
FROM file_numbers WHERE file_name = 'trips.txt'
