-- uses: update_items, timetable_calls
WITH sequences AS (
    SELECT *, lag(stop_sequence) OVER (PARTITION BY record_id ORDER BY place) AS sequence_before
    FROM update_items WHERE stop_sequence IS NOT NULL
), times AS (
    SELECT record_id, epoch, lag(epoch) OVER (PARTITION BY record_id ORDER BY place, side) AS epoch_before
    FROM (UNPIVOT update_items ON arrival_time, departure_time INTO NAME side VALUE epoch)
), violations AS (
    SELECT record_id, 'unknown_trip' AS rule_name FROM update_records ANTI JOIN trips USING (trip_id)
    WHERE trip_id IS NOT NULL
    UNION ALL
    SELECT record_id, 'wrong_route' FROM update_records u JOIN trips t USING (trip_id) WHERE u.route_id <> t.route_id
    UNION ALL
    SELECT record_id, 'unknown_call' FROM sequences ANTI JOIN timetable_calls USING (trip_id, stop_sequence)
    WHERE trip_id IN (SELECT trip_id FROM timetable_calls)
    UNION ALL
    SELECT record_id, 'wrong_stop' FROM sequences u JOIN timetable_calls c USING (trip_id, stop_sequence)
    WHERE u.stop_id <> c.stop_id
    UNION ALL
    SELECT record_id, 'sequence_not_rising' FROM sequences WHERE stop_sequence <= sequence_before
    UNION ALL
    SELECT record_id, 'time_backwards' FROM times WHERE epoch < epoch_before
)
SELECT record_id, rule_name, run_ts, agency_id, trip_id, count(*) AS nb_violations
FROM violations JOIN update_records USING (record_id) GROUP BY ALL
