-- The sound records of all downloaded files, each as a map from column name to text.
WITH lines AS (
    SELECT * EXCLUDE (csv_text, texts), unnest(texts) AS line, generate_subscripts(texts, 1)::BIGINT AS line_number
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM schedule_files
    )
), split AS (
    SELECT *, [
        nullif(if(
            field LIKE '"%',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(field, '^"([^"]|"")*"', ''),
            field), '')
        FOR field IN regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?),', 1)
    ] AS fields
    FROM lines
    WHERE line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*")?([^",][^,]*)?,)+')
)
SELECT r.file_id, r.dataset_id, r.download_date, r.file_name, r.line_number, map(h.fields, r.fields) AS item
FROM split r JOIN split h ON h.file_id = r.file_id AND h.line_number = 1
WHERE r.line_number > 1 AND len(r.fields) = len(h.fields)
