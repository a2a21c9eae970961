-- uses: trip_update_delays
WITH readings AS (
    SELECT *, if(arrival_time_offset > 300, 'raised', 'cleared') AS alert
    FROM trip_update_delays WHERE arrival_time_offset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_ts, trip_id ORDER BY stop_sequence, record_id DESC) = 1
)
SELECT service_date, trip_id, run_ts, alert, route_id, stop_id, arrival_time_offset
FROM readings WHERE arrival_time_offset NOT BETWEEN 121 AND 300
QUALIFY alert <> lag(alert, 1, 'cleared') OVER (PARTITION BY service_date, trip_id ORDER BY run_ts)
