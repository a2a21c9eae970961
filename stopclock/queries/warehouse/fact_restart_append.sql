-- uses: storable_candidates, vehicle_records
WITH halves AS (
    SELECT xtr_ts, 2 * epoch_us(run_ts) <= (
        SELECT epoch_us(min(run_ts)) + epoch_us(max(run_ts)) FROM vehicle_records) AS is_early
    FROM storable_candidates WHERE is_stored
)
SELECT 1 AS attempt, count(*) AS nb_offered, count(*) AS nb_inserted, count(*) AS nb_stored, max(xtr_ts) AS last_xtr_ts
FROM halves WHERE is_early
UNION ALL
SELECT 2, count(*), count(*) FILTER (NOT is_early), count(*), max(xtr_ts) FROM halves
UNION ALL
SELECT 3, count(*), 0, count(*), max(xtr_ts) FROM halves
