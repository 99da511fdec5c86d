WITH widths AS (
    SELECT dataset, count(*) AS width FROM declared_columns GROUP BY ALL
),
records AS (
    SELECT
        file_path, record_no, dataset, record_text, width,
        list(value ORDER BY column_position) AS v,
        arg_min(column_name, column_position) FILTER (
            NOT CASE number_type
                WHEN 'float' THEN
                    regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                WHEN 'integer' THEN
                    regexp_full_match(value, ' *[+-]?\d+ *')
                    AND (value IS NULL OR try_cast(value AS BIGINT) IS NOT NULL)
            END
        ) AS bad_column
    FROM csv_fields
    JOIN widths USING (dataset)
    LEFT JOIN declared_columns USING (dataset, column_position)
    GROUP BY ALL
)
SELECT
    file_path, record_no, dataset, record_text, v,
    CASE
        WHEN record_no = 1 THEN 'header'
        WHEN len(v) <> width THEN 'field_count'
        WHEN bad_column IS NOT NULL THEN 'bad_number'
        ELSE 'accepted'
    END AS verdict,
    if(verdict = 'bad_number', bad_column, NULL) AS column_name
FROM records
