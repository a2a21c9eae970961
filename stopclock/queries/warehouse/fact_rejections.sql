-- uses: fact_rule_checks
SELECT record_id, run_ts, trip_id, current_stop_sequence, stop_sequence, rule_name AS reason
FROM fact_rule_checks WHERE is_broken AND rule_name <> 'fk_route_id'
