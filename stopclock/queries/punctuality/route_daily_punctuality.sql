-- uses: observed_stop_events
SELECT
    *, nb_on_time / nb_events AS on_time_share,
    sum(nb_on_time) OVER seven_days / sum(nb_events) OVER seven_days AS on_time_share_7d
FROM (
    SELECT
        route_id, service_date, count(*) AS nb_events,
        count(*) FILTER (arrival_on_time_status = 0) AS nb_on_time,
        count(*) FILTER (arrival_on_time_status = 1) AS nb_nearly_on_time,
        count(*) FILTER (arrival_on_time_status = 9) AS nb_late,
        avg(arrival_time_offset) AS avg_arrival_time_offset
    FROM observed_stop_events GROUP BY ALL
)
WINDOW seven_days AS (PARTITION BY route_id ORDER BY service_date RANGE INTERVAL 6 DAY PRECEDING)
