-- uses: observed_stop_events
SELECT
    route_id,
    (row_number() OVER (
        PARTITION BY route_id ORDER BY median_arrival_time_offset DESC, nb_events DESC, stop_id))::INT AS stop_rank,
    stop_id, stop_name, nb_events, median_arrival_time_offset
FROM (
    SELECT route_id, stop_id, count(*) AS nb_events, median(arrival_time_offset) AS median_arrival_time_offset
    FROM observed_stop_events GROUP BY ALL
) LEFT JOIN stops USING (stop_id)
QUALIFY stop_rank <= 5
