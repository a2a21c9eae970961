-- uses: fact_rule_checks
SELECT service_date, rule_name, count(*) AS nb_checked, count(*) FILTER (is_broken) AS nb_violations
FROM fact_rule_checks GROUP BY ALL
