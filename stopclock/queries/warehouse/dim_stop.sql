SELECT stop_id AS id, parent_station, stop_name AS name, stop_lat AS lat, stop_lon AS lon, location_type
FROM stops WHERE location_type IN (0, 1)
