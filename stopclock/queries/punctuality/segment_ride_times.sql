-- uses: observed_stop_events, timetable_calls
WITH placed AS (
    SELECT * FROM observed_stop_events JOIN (
        SELECT trip_id, stop_sequence, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS place
        FROM timetable_calls
    ) USING (trip_id, stop_sequence)
), rides AS (
    SELECT
        a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
        epoch(b.real_arrival_time - a.real_arrival_time) AS taken,
        epoch(b.scheduled_arrival_time - a.scheduled_arrival_time) AS planned
    FROM placed a JOIN placed b ON b.service_date = a.service_date AND b.trip_id = a.trip_id AND b.place = a.place + 1
)
SELECT
    from_stop_id, to_stop_id, count(*) AS nb_rides, avg(planned) AS avg_planned_seconds,
    quantile_cont(taken, 0.5) AS median_seconds, quantile_cont(taken, 0.9) AS p90_seconds,
    sum(taken - planned)::BIGINT AS seconds_lost
FROM rides WHERE taken >= 0 GROUP BY ALL
