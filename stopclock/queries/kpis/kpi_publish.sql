-- uses: kpi_stale_vehicles, kpi_delay_per_snapshot, kpi_vehicle_position_delay, kpi_station_delay
-- uses: kpi_route_delay, kpi_delay_dow_time, kpi_on_time_gauge, kpi_stop_delay_filtered, fact_rows
SELECT *, (SELECT max(xtr_ts) FROM fact_rows) AS last_xtr_ts
FROM (
    SELECT 'vehicle_ts_outliers' AS output_name, count(*) AS nb_rows FROM kpi_stale_vehicles
    UNION ALL SELECT 'total_average_delay_wrt_time', count(*) FROM kpi_delay_per_snapshot
    UNION ALL SELECT 'vehicle_positions_with_delay', count(*) FROM kpi_vehicle_position_delay
    UNION ALL SELECT 'station_positions_with_avg_delay', count(*) FROM kpi_station_delay
    UNION ALL SELECT 'route_with_tot_avg_delay', count(*) FROM kpi_route_delay
    UNION ALL SELECT 'avg_delay_per_dow_and_time', count(*) FROM kpi_delay_dow_time
    UNION ALL SELECT 'nb_on_time_vehicle', count(*) FROM kpi_on_time_gauge
    UNION ALL SELECT 'delay_evolution_per_stop', count(*) FROM kpi_stop_delay_filtered
)
