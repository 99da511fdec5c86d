SELECT
    file_path, record_no, record_text,
    regexp_extract(file_path, '^raw/([^/]+)/', 1) AS dataset,
    place::INT AS column_position,
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text,
    if(field = '' OR text IN ('NULL', 'null'), NULL, text) AS value
FROM
    csv_records,
    unnest(
        regexp_extract_all(
            ',' || if(record_no = 1, ltrim(record_text, chr(65279)), record_text),
            ',("(?:[^"]|"")*"|[^,]*)',
            1
        )
    ) WITH ORDINALITY AS fields (field, place)
WHERE file_path LIKE '%.csv'
