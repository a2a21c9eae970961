-- uses: vehicle_records, timetable_calls
SELECT
    record_id, run_ts, v.trip_id, c.stop_id, stop_sequence,
    2 * 6371000 * asin(sqrt(
        pow(sin(radians(stop_lat - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(stop_lat)) * pow(sin(radians(stop_lon - longitude) / 2), 2)
    )) AS distance_m
FROM vehicle_records v JOIN timetable_calls c ON c.trip_id = v.trip_id JOIN stops s ON s.stop_id = c.stop_id
WHERE v.stop_id IS NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance_m, stop_sequence) = 1
