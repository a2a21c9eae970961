-- uses: aged_facts, stop_station_rollup
SELECT
    station_id, min(s.longitude) AS longitude, min(s.latitude) AS latitude,
    count(COLUMNS('.*_offset$')) AS 'nb_\0', avg(COLUMNS('.*_offset$')) AS 'avg_\0'
FROM aged_facts JOIN stop_station_rollup s USING (stop_id)
WHERE is_last
GROUP BY station_id
