-- uses: kpi_on_time_gauge
SELECT nb_on_time_vehicle + nb_nearly_on_time_vehicle AS "value", nb_vehicle AS maximum FROM kpi_on_time_gauge
