-- uses: headways
SELECT
    route_id, stop_id, count(*) AS nb_pairs,
    avg(planned_gap) AS avg_planned_gap, avg(real_gap) AS avg_real_gap,
    avg(abs(real_gap - planned_gap)) AS avg_gap_error,
    count(*) FILTER (planned_gap > 0 AND 4 * real_gap < planned_gap) AS nb_bunched
FROM headways GROUP BY ALL
