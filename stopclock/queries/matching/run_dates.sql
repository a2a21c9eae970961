-- The service date of every run.
SELECT timezone('UTC', run_ts) AS run_ts, (timezone('Europe/Paris', run_ts) - INTERVAL 4 HOUR)::DATE AS service_date
FROM (SELECT run_ts FROM vehicle_feed UNION SELECT run_ts FROM update_feed)
