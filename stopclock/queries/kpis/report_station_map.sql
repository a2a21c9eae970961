-- uses: kpi_station_delay
SELECT
    station_id, longitude, latitude, avg_arrival_time_offset,
    CASE WHEN v >= 300 THEN 1 WHEN v >= 0 THEN v / 300 ELSE 0 END AS r,
    CASE WHEN v >= 300 THEN 0 WHEN v >= 0 THEN (300 - v) / 300 WHEN v > -60 THEN (v + 60) / 60 ELSE 0 END AS g,
    CASE WHEN v <= -60 THEN 1 WHEN v < 0 THEN -v / 60 ELSE 0 END AS b
FROM (SELECT *, avg_arrival_time_offset AS v FROM kpi_station_delay)
