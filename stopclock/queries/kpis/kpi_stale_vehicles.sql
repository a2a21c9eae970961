-- uses: aged_facts
SELECT DISTINCT vehicle_id, xtr_ts, vehicle_ts, age_min AS ts_diff_in_min
FROM aged_facts WHERE is_last AND age_min >= 15
