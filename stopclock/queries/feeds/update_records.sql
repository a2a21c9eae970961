-- The distinct rows of the update feed, unchecked.
SELECT DISTINCT ON (record_id)
    record_id,
    timezone('UTC', run_ts) AS run_ts,
    timezone('UTC', received_at) AS received_at,
    (timezone('Europe/Paris', run_ts) - INTERVAL 4 HOUR)::DATE AS service_date,
    agency_id,
    entity_id,
    header_timestamp AS xtr_timestamp,
    f.trip_update.trip.trip_id AS trip_id,
    f.trip_update.trip.route_id AS route_id,
    f.trip_update.stop_time_update AS items
FROM update_feed f
