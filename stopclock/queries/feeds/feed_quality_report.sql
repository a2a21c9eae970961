-- uses: vehicle_records, update_records, update_items, feed_quarantine
WITH entities AS (
    SELECT 'vehicle' AS feed, run_ts, count(*) AS nb_entities, count(*) - count(stop_id) AS nb_without_stop
    FROM vehicle_records GROUP BY run_ts
    UNION ALL
    SELECT 'update', run_ts, count(*), 0 FROM update_records GROUP BY run_ts
), faults AS (
    SELECT feed, run_ts, count(DISTINCT record_id) AS nb FROM feed_quarantine GROUP BY ALL
), items AS (
    SELECT
        'update' AS feed, run_ts, count(*) AS nb,
        count(arrival_time) AS arrivals, count(departure_time) AS departures
    FROM update_items GROUP BY run_ts
)
SELECT
    feed, run_ts, nb_entities,
    coalesce(faults.nb, 0) AS nb_faulty,
    faults.nb IS NULL AS passed,
    nb_without_stop,
    coalesce(items.nb, 0) AS nb_stop_updates,
    coalesce(items.nb - arrivals, 0) AS nb_missing_arrival,
    coalesce(items.nb - departures, 0) AS nb_missing_departure
FROM entities LEFT JOIN faults USING (feed, run_ts) LEFT JOIN items USING (feed, run_ts)
