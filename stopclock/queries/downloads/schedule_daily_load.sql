-- uses: schedule_change_decision, file_numbers
WITH checks AS (
    SELECT
        dataset_id, download_date, file_name, count(*) AS nb_kept,
        file_name <> 'stop_times.txt' AND count(DISTINCT item[replace(file_name, 's.txt', '_id')]) < count(*) AS is_bad
    FROM file_numbers
    WHERE file_name <> 'stops.txt' OR whole['location_type'] IN (0, 1)
    GROUP BY dataset_id, download_date, file_name
), actions AS (
    SELECT
        dataset_id, download_date, file_name,
        CASE
            WHEN state = 'missing' THEN 'missing' WHEN state = 'identical' THEN 'skipped'
            WHEN is_bad THEN 'rejected' ELSE 'loaded' END AS "action",
        CASE WHEN exit_code = 0 THEN coalesce(nb_kept, 0) END AS nb_read
    FROM schedule_change_decision LEFT JOIN checks USING (dataset_id, download_date, file_name)
)
SELECT *, coalesce(last_value(if("action" = 'loaded', nb_read, NULL) IGNORE NULLS) OVER (
    PARTITION BY dataset_id, file_name ORDER BY download_date), 0) AS nb_stored
FROM actions
