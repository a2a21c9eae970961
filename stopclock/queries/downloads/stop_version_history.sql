-- uses: scan_stops_files
WITH editions AS (
    SELECT file_id, dataset_id, download_date, row_number() OVER w AS edition, lead(download_date) OVER w AS next_date
    FROM schedule_files WHERE file_name = 'stops.txt'
    WINDOW w AS (PARTITION BY dataset_id ORDER BY download_date)
), listed AS (
    SELECT * FROM scan_stops_files JOIN editions USING (file_id)
    WHERE stop_id IS NOT NULL AND location_type IN (0, 1)
    QUALIFY line_number = max(line_number) OVER (PARTITION BY file_id, stop_id)
), streaks AS (
    SELECT *, edition - row_number() OVER (
        PARTITION BY dataset_id, stop_id, stop_name, stop_lat, stop_lon, location_type, parent_station
        ORDER BY edition) AS streak
    FROM listed
)
SELECT
    dataset_id, stop_id, min(download_date) AS valid_from, last(next_date ORDER BY edition) AS valid_to,
    stop_name, stop_lat, stop_lon, location_type, parent_station
FROM streaks
GROUP BY dataset_id, stop_id, stop_name, stop_lat, stop_lon, location_type, parent_station, streak
