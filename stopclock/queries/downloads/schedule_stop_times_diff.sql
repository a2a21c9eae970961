-- uses: scan_stop_times_files
WITH newest AS (
    SELECT DISTINCT trip_id, stop_sequence, [stop_id, arrival_time, departure_time] AS listing
    FROM scan_stop_times_files
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND file_id IN (
        SELECT arg_max(file_id, download_date) FROM schedule_files
        WHERE file_name = 'stop_times.txt' GROUP BY dataset_id)
), incoming AS (
    SELECT trip_id, stop_sequence, count(*) AS nb, if(count(*) = 1, first(listing), NULL) AS n
    FROM newest GROUP BY trip_id, stop_sequence
), stored AS (
    SELECT DISTINCT trip_id, stop_sequence, [nullif(v, '') FOR v IN [stop_id, arrival_time, departure_time]] AS o
    FROM stop_times
)
SELECT
    trip_id, stop_sequence,
    CASE
        WHEN nb > 1 THEN 'conflict' WHEN o IS NULL THEN 'inserted' WHEN n IS NULL THEN 'deleted'
        ELSE 'changed' END AS change,
    o[1] AS old_stop_id, n[1] AS new_stop_id, o[2] AS old_arrival_time, n[2] AS new_arrival_time,
    o[3] AS old_departure_time, n[3] AS new_departure_time
FROM stored FULL JOIN incoming USING (trip_id, stop_sequence)
WHERE nb > 1 OR o IS DISTINCT FROM n
