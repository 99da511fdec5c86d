WITH files AS (
    SELECT
        file_name,
        (SELECT count(*) FROM raw_clickstream WHERE metadata_filename = file_name) AS old_rows,
        count(*) FILTER (is_event) AS good,
        count(*) FILTER (NOT is_event) AS bad
    FROM (SELECT DISTINCT file_name FROM click_files)
    LEFT JOIN click_file_lines AS lines ON lines.metadata_filename = file_name
    GROUP BY file_name
)
SELECT
    file_name,
    CASE
        WHEN old_rows > 0 THEN 'skipped'
        WHEN good > 0 THEN if(bad > 0, 'partial', 'loaded')
        ELSE if(bad > 0, 'failed', 'empty')
    END AS load_status,
    if(old_rows > 0, 0, good) AS rows_added,
    if(old_rows > 0, 0, bad) AS rows_quarantined,
    old_rows + rows_added AS rows_in_table
FROM files
