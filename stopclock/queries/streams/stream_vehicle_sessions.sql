-- uses: vehicle_records
WITH marked AS (
    SELECT *, run_ts < lag(run_ts) OVER (PARTITION BY vehicle_id ORDER BY run_ts) + INTERVAL 50 MINUTE AS goes_on
    FROM vehicle_records WHERE vehicle_id IS NOT NULL
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY vehicle_id ORDER BY run_ts) AS spell FROM marked
)
SELECT
    vehicle_id, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
    count(DISTINCT run_ts) AS nb_runs, count(DISTINCT trip_id) AS nb_trips
FROM numbered GROUP BY vehicle_id, spell
