-- uses: aged_facts
SELECT
    stop_id, route_id, trip_id, scheduled_arrival_time,
    count(*) AS nb_arrival_time_offset,
    quantile_cont(arrival_time_offset, 0.5) AS median_arrival_time_offset
FROM aged_facts
WHERE age_min <= 15 AND xtr_ts < real_arrival_time
    AND floor(epoch(xtr_ts) / 60) - floor(epoch(scheduled_arrival_time) / 60) BETWEEN -7 AND 7
GROUP BY ALL
