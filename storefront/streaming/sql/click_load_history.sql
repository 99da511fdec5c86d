SELECT
    file_name,
    arrived_at,
    strlen(body) AS file_bytes,
    count(is_event) AS rows_parsed,
    count(*) FILTER (is_event) AS rows_loaded,
    count(*) FILTER (NOT is_event) AS error_count,
    min(metadata_file_row_number) FILTER (NOT is_event) AS first_error_row,
    if(
        rows_loaded > 0,
        if(error_count > 0, 'partial', 'loaded'),
        if(error_count > 0, 'failed', 'empty')
    ) AS load_status
FROM (SELECT DISTINCT * FROM click_files)
LEFT JOIN click_file_lines AS lines ON lines.metadata_filename = file_name
GROUP BY file_name, arrived_at, body
