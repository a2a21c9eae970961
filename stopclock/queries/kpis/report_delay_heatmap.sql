-- uses: aged_facts
WITH cells AS (
    SELECT
        (round_even(epoch(wall::TIME) / 36, 0) / 100)::DECIMAL(4, 2) AS ftime,
        isodow(wall) AS dow,
        round_even(100 * sum(arrival_time_offset) / count(arrival_time_offset), 0)::BIGINT / 100 AS mean
    FROM (SELECT *, timezone('Europe/Paris', timezone('UTC', xtr_ts)) AS wall FROM aged_facts WHERE age_min <= 15)
    GROUP BY 1, 2
)
SELECT
    ftime,
    max(mean) FILTER (dow = 1) AS dow_1, max(mean) FILTER (dow = 2) AS dow_2,
    max(mean) FILTER (dow = 3) AS dow_3, max(mean) FILTER (dow = 4) AS dow_4,
    max(mean) FILTER (dow = 5) AS dow_5, max(mean) FILTER (dow = 6) AS dow_6,
    max(mean) FILTER (dow = 7) AS dow_7
FROM cells GROUP BY ftime
