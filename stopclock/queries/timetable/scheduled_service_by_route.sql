-- uses: service_days, trip_spans
SELECT
    route_id, service_date, count(*) AS nb_trips,
    coalesce(sum(nb_calls), 0)::BIGINT AS nb_calls,
    coalesce(sum(ends - starts), 0)::BIGINT AS service_seconds,
    min(starts) AS first_seconds, max(ends) AS last_seconds
FROM trips JOIN service_days USING (service_id) LEFT JOIN trip_spans USING (trip_id)
GROUP BY route_id, service_date
