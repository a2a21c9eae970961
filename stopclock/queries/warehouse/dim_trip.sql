SELECT trip_id AS id, trip_headsign AS headsign, trip_short_name AS short_name, direction_id FROM trips
