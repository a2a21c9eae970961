-- uses: feed_vehicle_positions
WITH reports AS (
    SELECT vehicle_id, run_ts, arg_max(floor(xtr_timestamp / 60) - floor(vehicle_timestamp / 60), record_id) AS age_min
    FROM feed_vehicle_positions GROUP BY ALL
), marked AS (
    SELECT *, lag(age_min) OVER runs >= 15 AND run_ts <= lag(run_ts) OVER runs + INTERVAL 30 MINUTE AS goes_on
    FROM reports WINDOW runs AS (PARTITION BY vehicle_id ORDER BY run_ts)
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY vehicle_id ORDER BY run_ts) AS episode
    FROM marked WHERE age_min >= 15
)
SELECT
    vehicle_id, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS nb_reports,
    max(age_min)::BIGINT AS max_age_min
FROM numbered GROUP BY vehicle_id, episode
