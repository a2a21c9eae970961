-- uses: dim_stop
SELECT id AS stop_id, id AS station_id, lon AS longitude, lat AS latitude
FROM dim_stop WHERE parent_station IS NULL
UNION ALL
SELECT child.id, child.parent_station, parent.lon, parent.lat
FROM dim_stop child LEFT JOIN dim_stop parent ON parent.id = child.parent_station
WHERE child.parent_station IS NOT NULL
