-- uses: aged_facts
SELECT xtr_ts, count(*) AS nb_data_arrival, avg(arrival_time_offset) AS avg_arrival_time_offset
FROM aged_facts WHERE age_min <= 15 AND arrival_time_offset IS NOT NULL
GROUP BY ALL
