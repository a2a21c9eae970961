-- The predicted arrivals that a later run revised, with the delay that it settled on.
-- uses: trip_update_delays, observed_stop_events
SELECT
    p.run_ts, p.entity_id, p.stop_sequence, p.trip_id, p.service_date, p.route_id,
    p.arrival_time_offset AS feed_offset, e.arrival_time_offset AS final_offset,
    epoch(p.real_arrival_time - e.real_arrival_time) AS miss,
    epoch(p.real_arrival_time - p.xtr_ts) AS horizon
FROM trip_update_delays p JOIN observed_stop_events e USING (service_date, trip_id, stop_sequence)
WHERE p.arrival_time_offset IS NOT NULL AND e.run_ts > p.run_ts
