-- uses: trip_update_delays
SELECT
    route_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS nb_predictions, count(*) FILTER (arrival_time_offset > 300) AS nb_late,
    avg(arrival_time_offset) AS avg_arrival_time_offset, max(arrival_time_offset) AS max_arrival_time_offset
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, run_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM trip_update_delays WHERE arrival_time_offset IS NOT NULL
)
GROUP BY route_id, window_start
