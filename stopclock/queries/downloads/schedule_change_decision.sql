WITH due AS (
    SELECT *, unnest(['routes.txt', 'stops.txt', 'trips.txt', 'stop_times.txt']) AS file_name
    FROM (
        SELECT dataset_id, unnest((SELECT list(DISTINCT download_date) FROM schedule_files)) AS download_date
        FROM (SELECT DISTINCT dataset_id FROM schedule_files)
    )
)
SELECT
    due.*, earlier.download_date AS stored_date,
    CASE
        WHEN today.file_id IS NULL THEN 'missing' WHEN earlier.file_id IS NULL THEN 'first'
        WHEN today.csv_text = earlier.csv_text THEN 'identical' ELSE 'different' END AS state,
    CASE state WHEN 'missing' THEN 1 WHEN 'identical' THEN 99 ELSE 0 END AS exit_code
FROM due
LEFT JOIN schedule_files today USING (dataset_id, download_date, file_name)
ASOF LEFT JOIN schedule_files earlier
    ON earlier.dataset_id = due.dataset_id AND earlier.file_name = due.file_name
    AND due.download_date > earlier.download_date
