-- uses: headways
WITH gaps AS (
    SELECT
        route_id, planned_gap AS planned, greatest(real_gap, 0) AS actual,
        if(planned <= 1800, planned, NULL) AS short_planned, if(planned <= 1800, actual, NULL) AS short_actual
    FROM headways
)
SELECT
    route_id, count(*) AS nb_gaps,
    sum(planned * planned) / nullif(2 * sum(planned), 0) AS planned_wait_seconds,
    sum(actual * actual) / nullif(2 * sum(actual), 0) AS real_wait_seconds,
    real_wait_seconds - planned_wait_seconds AS excess_wait_seconds,
    count(short_planned) AS nb_frequent_gaps,
    sum(short_actual * short_actual) / nullif(2 * sum(short_actual), 0)
        - sum(short_planned * short_planned) / nullif(2 * sum(short_planned), 0) AS frequent_excess_wait_seconds
FROM gaps GROUP BY route_id
