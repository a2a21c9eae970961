-- uses: aged_facts
SELECT
    sum((status >= 0)::INT)::BIGINT AS nb_vehicle,
    sum((status = 0)::INT)::BIGINT AS nb_on_time_vehicle,
    sum((status = 1)::INT)::BIGINT AS nb_nearly_on_time_vehicle
FROM (
    SELECT first(arrival_on_time_status ORDER BY stop_sequence, trip_id, current_stop_sequence) AS status
    FROM aged_facts WHERE is_last AND age_min <= 15
    GROUP BY vehicle_id
)
