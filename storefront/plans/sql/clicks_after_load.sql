SELECT * FROM raw_clickstream
UNION ALL
SELECT * EXCLUDE (is_event)
FROM click_file_lines
WHERE is_event AND metadata_filename NOT IN (SELECT metadata_filename FROM raw_clickstream)
