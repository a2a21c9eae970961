-- uses: fact_rows, dim_route
SELECT
    route_id, short_name AS name, color,
    count(COLUMNS('.*_offset$')) AS 'nb_\0', avg(COLUMNS('.*_offset$')) AS 'avg_\0'
FROM fact_rows JOIN dim_route ON id = route_id
GROUP BY route_id, short_name, color
