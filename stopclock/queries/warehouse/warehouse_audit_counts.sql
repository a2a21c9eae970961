-- uses: dim_route, dim_stop, dim_trip, dim_time_merge, fact_rows
SELECT 'vehicle_next_stop_times' AS table_name, count(*) AS nb_rows, max(xtr_ts) AS last_xtr_ts FROM fact_rows
UNION ALL SELECT 'dim_route', count(*), NULL FROM dim_route
UNION ALL SELECT 'dim_stop', count(*), NULL FROM dim_stop
UNION ALL SELECT 'dim_trip', count(*), NULL FROM dim_trip
UNION ALL SELECT 'dim_time', count(*), NULL FROM dim_time_merge
