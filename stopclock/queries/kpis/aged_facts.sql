-- The facts with the age of their position, and whether they belong to the last snapshot.
-- uses: fact_rows
SELECT
    *,
    (floor(epoch(xtr_ts) / 60) - floor(epoch(vehicle_ts) / 60))::BIGINT AS age_min,
    xtr_ts = max(xtr_ts) OVER () AS is_last
FROM fact_rows
