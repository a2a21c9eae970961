-- uses: service_days, all_records
WITH seen AS (
    SELECT DISTINCT service_date, trip_id FROM all_records
    WHERE service_date < (SELECT max(service_date) FROM all_records)
), planned AS (
    SELECT service_date, trip_id, route_id FROM trips JOIN service_days USING (service_id)
    WHERE service_date IN (SELECT service_date FROM seen)
)
SELECT *, 'missed' AS finding FROM planned ANTI JOIN seen USING (service_date, trip_id)
UNION ALL
SELECT service_date, trip_id, route_id, if(route_id IS NULL, 'unknown', 'unplanned')
FROM (SELECT * FROM seen ANTI JOIN planned USING (service_date, trip_id)) LEFT JOIN trips USING (trip_id)
WHERE trip_id IS NOT NULL
