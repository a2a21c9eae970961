-- uses: observed_stop_events
WITH route_days AS (
    SELECT route_id, service_date, count(*) AS nb_events, median(arrival_time_offset) AS day_median
    FROM observed_stop_events GROUP BY ALL
), usual AS (
    SELECT route_id, median(day_median) AS usual_median, mad(day_median) AS deviation
    FROM route_days GROUP BY route_id HAVING count(*) >= 5
)
SELECT * FROM route_days JOIN usual USING (route_id)
WHERE day_median - usual_median > greatest(60, 4 * deviation)
