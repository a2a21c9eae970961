-- uses: all_records
SELECT
    feed, run_ts,
    lag(run_ts) OVER runs AS previous_run_ts,
    ceil((epoch_us(run_ts) - epoch_us(lag(run_ts) OVER runs)) / 900e6)::BIGINT - 1 AS nb_missed_runs,
    coalesce(served <= lag(served) OVER runs, false) AS frozen
FROM (SELECT feed, run_ts, max(xtr_timestamp) AS served FROM all_records GROUP BY ALL)
WINDOW runs AS (PARTITION BY feed ORDER BY run_ts)
QUALIFY nb_missed_runs > 0 OR frozen
