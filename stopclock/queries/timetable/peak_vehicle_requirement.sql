-- uses: service_days, trip_spans
WITH journeys AS (
    SELECT route_id, service_date, starts, ends
    FROM trips JOIN service_days USING (service_id) JOIN trip_spans USING (trip_id)
)
SELECT route_id, service_date, count(*) AS nb_vehicles, moment AS peak_seconds
FROM (SELECT DISTINCT route_id, service_date, starts AS moment FROM journeys)
JOIN journeys USING (route_id, service_date)
WHERE starts <= moment AND moment < ends
GROUP BY route_id, service_date, moment
QUALIFY row_number() OVER (PARTITION BY route_id, service_date ORDER BY count(*) DESC, moment) = 1
