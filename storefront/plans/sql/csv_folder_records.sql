-- The first alternative is a well-formed record; where none starts, one line is taken.
WITH patterns AS (
    SELECT
        '(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)' AS field,
        field || '(?:,' || field || ')*(?:\r?\n|\z)' AS record
),
records AS (
    SELECT file_path, record_no, written, record
    FROM
        csv_files,
        patterns,
        unnest(regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), record || '|[^\n]*\n?'))
            WITH ORDINALITY AS found (written, record_no)
    WHERE ends_with(file_path, '.csv') AND written <> ''
)
SELECT
    file_path,
    record_no,
    regexp_replace(written, '\r?\n\z', '') AS record_text,
    NOT regexp_full_match(written, record) AS broken_quote
FROM records
