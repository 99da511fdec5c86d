WITH fields AS (
    SELECT *, regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed FROM csv_fields
),
classified AS (
    SELECT
        file_path, column_position,
        CASE
            WHEN lower(trimmed) IN ('', 'null', 'none', 'na', 'n/a', 'nan') THEN NULL
            WHEN lower(trimmed) IN ('true', 'false') THEN 'boolean'
            WHEN regexp_full_match(trimmed, '[+-]?\d+(_\d+)*') THEN 'integer'
            WHEN regexp_full_match(
                regexp_replace(lower(trimmed), '\d+(_\d+)*', '0', 'g'),
                '[+-]?((0|0\.|\.0|0\.0)(e[+-]?0)?|inf|infinity)'
            ) THEN 'float'
            WHEN regexp_full_match(trimmed, '\d{4}(-\d\d?){2}[ T]\d\d?(:\d\d?){2}(\.\d{1,6})?')
                AND try_strptime(
                    replace(split_part(trimmed, '.', 1), 'T', ' '), '%Y-%m-%d %H:%M:%S'
                ) IS NOT NULL THEN 'datetime'
            WHEN regexp_full_match(trimmed, '\d{4}(-\d\d?){2}|(\d\d?/){2}\d{4}')
                AND try_strptime(trimmed, ['%Y-%m-%d', '%d/%m/%Y', '%m/%d/%Y']) IS NOT NULL
                THEN 'date'
            ELSE 'string'
        END AS kind
    FROM fields
    WHERE record_no > 1
),
merged AS (
    SELECT file_path, column_position, string_agg(DISTINCT kind, '+' ORDER BY kind) AS kinds
    FROM classified
    GROUP BY ALL
)
SELECT
    file_path, column_position, text AS column_name,
    CASE
        WHEN kinds = 'float+integer' THEN 'float'
        WHEN kinds = 'date+datetime' THEN 'datetime'
        WHEN kinds LIKE '%+%' THEN 'string'
        ELSE coalesce(kinds, 'null')
    END AS inferred_type
FROM fields
LEFT JOIN merged USING (file_path, column_position)
WHERE record_no = 1
