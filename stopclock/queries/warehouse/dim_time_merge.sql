-- uses: fact_rows
SELECT
    event_ts, wall::DATE AS "date", year(wall)::INT AS "year", month(wall)::INT AS "month",
    day(wall)::INT AS day_of_month, week(wall)::INT AS "week", isodow(wall)::INT AS day_of_week,
    strftime(wall, '%H:%M:%S') AS "time", hour(wall)::INT AS "hour", minute(wall)::INT AS "minute"
FROM (
    SELECT event_ts, timezone('Europe/Paris', timezone('UTC', event_ts)) AS wall
    FROM (SELECT xtr_ts AS event_ts FROM fact_rows UNION SELECT vehicle_ts FROM fact_rows)
)
