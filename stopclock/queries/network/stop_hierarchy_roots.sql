-- Walks down from the roots and from the missing parents; whatever is not reached hangs on a cycle.
WITH RECURSIVE reached AS (
    SELECT
        stop_id, if(parent_station IS NULL, 'ok', 'orphan') AS state,
        if(parent_station IS NULL, stop_id, NULL) AS root_id, if(parent_station IS NULL, 0, NULL) AS depth
    FROM stops WHERE parent_station IS NULL OR parent_station NOT IN (SELECT stop_id FROM stops)
    UNION ALL
    SELECT s.stop_id, state, root_id, depth + 1 FROM reached r JOIN stops s ON s.parent_station = r.stop_id
)
SELECT stop_id, coalesce(state, 'cycle') AS state, root_id, depth FROM stops LEFT JOIN reached USING (stop_id)
