-- uses: aged_facts
SELECT vehicle_id, trip_id, longitude, latitude, COLUMNS('_offset$'), current_stop_id, current_stop_sequence
FROM aged_facts WHERE is_last AND age_min <= 15 AND stop_sequence = current_stop_sequence
