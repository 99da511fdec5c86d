SELECT
    metadata_filename, metadata_file_row_number, event_id, raw_session_id, event_ts,
    enhanced_session_id
FROM visitor_timelines
WHERE raw_session_id IS NOT NULL AND event_ts IS NOT NULL
