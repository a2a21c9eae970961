-- uses: station_calls, station_links
WITH RECURSIVE neighbours AS (
    SELECT source, target FROM station_links UNION SELECT target, source FROM station_links
), reached AS (
    SELECT DISTINCT station_id, station_id AS from_id FROM station_calls
    UNION
    SELECT target, from_id FROM reached JOIN neighbours ON source = station_id WHERE from_id < target
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS nb_stations
FROM (SELECT station_id, min(from_id) AS component_id FROM reached GROUP BY station_id)
