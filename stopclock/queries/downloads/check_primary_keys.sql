-- uses: file_numbers
SELECT
    file_id, file_name, key_id, key_sequence,
    CASE
        WHEN key_id IS NULL OR file_name = 'stop_times.txt' AND key_sequence IS NULL THEN 'null_key'
        WHEN count(*) > 1 THEN 'repeated_key' END AS violation,
    count(*) AS nb_records
FROM (
    SELECT
        file_id, file_name,
        item[CASE file_name
            WHEN 'routes.txt' THEN 'route_id' WHEN 'stops.txt' THEN 'stop_id' ELSE 'trip_id' END] AS key_id,
        CASE file_name WHEN 'stop_times.txt' THEN whole['stop_sequence'] END AS key_sequence
    FROM file_numbers WHERE file_name IN ('routes.txt', 'stops.txt', 'trips.txt', 'stop_times.txt')
)
GROUP BY file_id, file_name, key_id, key_sequence
HAVING violation IS NOT NULL
