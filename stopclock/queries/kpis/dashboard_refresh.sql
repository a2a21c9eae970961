-- uses: kpi_stale_vehicles, kpi_delay_per_snapshot, kpi_route_delay, kpi_stop_delay_filtered, report_on_time_gauge
SELECT panel, nullif(caption, '') AS "label", x_ts, y::DOUBLE AS y, nullif(color, '') AS color
FROM (
    SELECT 'stale' AS panel, vehicle_id AS caption, NULL AS x_ts, ts_diff_in_min AS y, NULL AS color
    FROM kpi_stale_vehicles
    UNION ALL SELECT 'network', NULL, xtr_ts, avg_arrival_time_offset, NULL FROM kpi_delay_per_snapshot
    UNION ALL SELECT 'routes', name, NULL, avg_departure_time_offset, color FROM kpi_route_delay
    UNION ALL SELECT 'stop', NULL, scheduled_arrival_time, median_arrival_time_offset, NULL FROM kpi_stop_delay_filtered
    UNION ALL SELECT 'gauge', 'value', NULL, "value", NULL FROM report_on_time_gauge
    UNION ALL SELECT 'gauge', 'maximum', NULL, maximum, NULL FROM report_on_time_gauge
)
