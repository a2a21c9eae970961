-- The records again, with maps of those of their fields that are whole and decimal numbers.
-- uses: file_records
SELECT
    *,
    map(map_keys(item), [
        try_cast(regexp_extract(v, '^\s*[+-]?\d+\s*$') AS INT) FOR v IN map_values(item)]) AS whole,
    map(map_keys(item), [
        nullif(nullif(try_cast(regexp_extract(v, '^\s*[+-]?[\d.]+([eE][+-]?\d+)?\s*$') AS DOUBLE), 'inf'), '-inf')
        FOR v IN map_values(item)]) AS fractional
FROM file_records
