-- Every element of every list of predicted calls, unchecked.
-- uses: update_records
SELECT
    * EXCLUDE (item),
    item.stop_id AS stop_id,
    item.stop_sequence AS stop_sequence,
    item.arrival.time AS arrival_time,
    item.departure.time AS departure_time
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM update_records
)
