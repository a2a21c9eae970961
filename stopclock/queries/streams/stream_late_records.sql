-- uses: update_records
SELECT
    agency_id, date_trunc('hour', run_ts) AS hour_start, count(*) AS nb_records,
    count(*) FILTER (waited > 900) AS nb_late, count(*) FILTER (waited > 3600) AS nb_very_late,
    max(waited) AS max_lag_seconds
FROM (SELECT *, floor(epoch(received_at - run_ts))::BIGINT AS waited FROM update_records)
GROUP BY ALL
