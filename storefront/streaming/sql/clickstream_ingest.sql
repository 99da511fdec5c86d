WITH raw_clickstream AS MATERIALIZED (FROM click_file_lines)
SELECT metadata_filename, metadata_file_row_number, event_id, user_id, raw_session_id, event_ts
FROM click_events
