SELECT event_data, metadata_filename, metadata_file_row_number, ingested_at
FROM raw_clickstream
WHERE json_type(try_cast(event_data AS JSON)) IS DISTINCT FROM 'OBJECT'
