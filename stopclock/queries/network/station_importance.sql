-- uses: station_calls, station_links
WITH RECURSIVE stations AS (
    SELECT station_id, station_id NOT IN (SELECT source FROM station_links) AS is_sink, 1 / count(*) OVER () AS even
    FROM (SELECT DISTINCT station_id FROM station_calls)
), flows AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS portion FROM station_links
), scores AS (
    SELECT 0 AS step, station_id, is_sink, even, even AS score FROM stations
    UNION ALL
    SELECT step + 1, station_id, is_sink, even,
        0.15 * even + 0.85 * (coalesce(received, 0) + even * sum(if(is_sink, score, 0)) OVER ())
    FROM scores LEFT JOIN (
        SELECT target, sum(score * portion) AS received FROM scores JOIN flows ON source = station_id GROUP BY target
    ) ON target = station_id
    WHERE step < 20
)
SELECT station_id, score FROM scores WHERE step = 20
