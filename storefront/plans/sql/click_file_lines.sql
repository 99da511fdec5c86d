SELECT
    event_data, file_name AS metadata_filename, metadata_file_row_number, arrived_at AS ingested_at,
    coalesce(json_type(try_cast(event_data AS JSON)) = 'OBJECT', false) AS is_event
FROM
    (SELECT DISTINCT * FROM click_files),
    unnest(regexp_extract_all(body, '[^\n]*[^\s\pZ][^\n]*'))
        WITH ORDINALITY AS lines (event_data, metadata_file_row_number)
