WITH found AS (
    SELECT file_path, dataset, column_position, text AS found_name
    FROM csv_fields
    WHERE record_no = 1 AND dataset IN (SELECT dataset FROM declared_columns)
),
expected AS (
    SELECT DISTINCT file_path, dataset, declared.column_position, column_name AS expected_name
    FROM found
    JOIN declared_columns AS declared USING (dataset)
)
SELECT
    file_path, column_position, dataset, expected_name, found_name,
    CASE
        WHEN expected_name IS NULL THEN 'extra'
        WHEN found_name IS NULL THEN 'missing'
        ELSE 'renamed'
    END AS drift
FROM found
FULL JOIN expected USING (file_path, dataset, column_position)
WHERE lower(regexp_replace(found_name, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM expected_name
