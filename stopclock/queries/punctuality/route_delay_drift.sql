-- uses: observed_stop_events
SELECT
    route_id, count(*) AS nb_events,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r_squared
FROM (
    SELECT
        route_id, arrival_time_offset AS y,
        epoch(scheduled_arrival_time - min(scheduled_arrival_time) OVER (PARTITION BY service_date, trip_id)) / 60 AS x
    FROM observed_stop_events
)
GROUP BY route_id
