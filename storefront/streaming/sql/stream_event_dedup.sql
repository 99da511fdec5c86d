SELECT
    metadata_filename, metadata_file_row_number, event_id, user_id, raw_session_id, event_ts,
    event_action, ingested_at
FROM click_events
QUALIFY event_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY event_id ORDER BY ingested_at, metadata_filename, metadata_file_row_number
)
