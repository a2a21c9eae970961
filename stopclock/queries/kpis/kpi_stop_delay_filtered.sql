-- uses: kpi_stop_delay_evolution
SELECT * FROM kpi_stop_delay_evolution WHERE stop_id = '4271' AND route_id = '09'
