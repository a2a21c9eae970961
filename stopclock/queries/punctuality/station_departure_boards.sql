-- uses: trip_update_delays
WITH last_run AS (
    SELECT * FROM trip_update_delays
    WHERE run_ts = (SELECT max(run_ts) FROM trip_update_delays)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY trip_id, stop_sequence)
)
SELECT
    coalesce(parent_station, stop_id) AS station_id,
    (row_number() OVER (
        PARTITION BY station_id ORDER BY real_departure_time, trip_id, stop_sequence))::INT AS board_rank,
    stop_id, last_run.route_id, trip_id, trip_headsign, real_departure_time, departure_time_offset
FROM last_run LEFT JOIN stops USING (stop_id) LEFT JOIN trips USING (trip_id)
WHERE real_departure_time >= run_ts
QUALIFY board_rank <= 3
