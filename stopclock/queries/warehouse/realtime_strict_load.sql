-- uses: run_dates, feed_quarantine, feed_trip_updates, vehicle_remaining_stops, timetable_calls
WITH night_calls AS (
    FROM timetable_calls WHERE arrival_seconds >= 86400 OR departure_seconds >= 86400
), needed AS (
    SELECT run_ts, trip_id, stop_sequence FROM vehicle_remaining_stops JOIN night_calls USING (trip_id, stop_sequence)
    UNION
    SELECT run_ts, trip_id, stop_sequence
    FROM feed_trip_updates JOIN night_calls USING (trip_id, stop_id, stop_sequence)
), judged AS (
    SELECT
        run_ts,
        (SELECT count(DISTINCT (feed, record_id)) FROM feed_quarantine q WHERE q.run_ts = r.run_ts) AS nb_faulty,
        (SELECT count(*) FROM needed n WHERE n.run_ts = r.run_ts) AS nb_past_midnight
    FROM run_dates r
), known_stops AS (
    SELECT stop_id FROM stops WHERE coalesce(location_type, 0) IN (0, 1)
), first_visits AS (
    FROM vehicle_remaining_stops
    QUALIFY current_stop_sequence = min(current_stop_sequence) OVER (PARTITION BY record_id)
), winners AS (
    SELECT min(run_ts) AS run_ts
    FROM first_visits JOIN judged USING (run_ts)
    WHERE nb_faulty + nb_past_midnight = 0
        AND scheduled_arrival_time IS NOT NULL AND scheduled_departure_time IS NOT NULL
        AND trip_id IN (SELECT trip_id FROM trips)
        AND stop_id IN (FROM known_stops) AND current_stop_id IN (FROM known_stops)
    GROUP BY xtr_ts, vehicle_id, trip_id, current_stop_sequence, stop_sequence
)
SELECT
    run_ts,
    CASE WHEN nb_faulty > 0 THEN 'missing_field' WHEN nb_past_midnight > 0 THEN 'past_midnight' ELSE 'loaded' END
        AS outcome,
    nb_faulty, nb_past_midnight, (SELECT count(*) FROM winners w WHERE w.run_ts = judged.run_ts) AS nb_stored
FROM judged
