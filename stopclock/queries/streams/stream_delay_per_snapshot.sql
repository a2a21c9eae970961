-- uses: kpi_delay_per_snapshot
SELECT * FROM kpi_delay_per_snapshot
