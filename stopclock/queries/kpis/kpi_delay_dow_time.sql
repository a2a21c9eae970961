-- uses: aged_facts
SELECT
    isodow(wall)::INT AS day_of_week, strftime(wall, '%H:%M:%S') AS "time",
    count(COLUMNS('.*_offset$')) AS 'nb_\0', avg(COLUMNS('.*_offset$')) AS 'avg_\0'
FROM (SELECT *, timezone('Europe/Paris', timezone('UTC', xtr_ts)) AS wall FROM aged_facts WHERE age_min <= 15)
GROUP BY 1, 2
