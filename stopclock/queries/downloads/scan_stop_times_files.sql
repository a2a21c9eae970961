-- uses: file_numbers
SELECT
    file_id, line_number, item['trip_id'] AS trip_id, item['arrival_time'] AS arrival_time,
    item['departure_time'] AS departure_time, item['stop_id'] AS stop_id, whole['stop_sequence'] AS stop_sequence,
    whole['pickup_type'] AS pickup_type, whole['drop_off_type'] AS drop_off_type
FROM file_numbers WHERE file_name = 'stop_times.txt'
