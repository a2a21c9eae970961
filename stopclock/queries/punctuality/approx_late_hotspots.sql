-- uses: trip_update_delays
SELECT route_id, stop_id, count(*) AS nb_late
FROM trip_update_delays WHERE arrival_on_time_status = 9
GROUP BY route_id, stop_id
QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()
