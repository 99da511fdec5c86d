WITH loaded AS MATERIALIZED (FROM clicks_after_load),
repaired AS (WITH raw_clickstream AS (FROM loaded) FROM visitor_timelines)
SELECT
    metadata_filename, metadata_file_row_number, repaired.event_id,
    earlier.enhanced_session_id AS old_session_id,
    repaired.enhanced_session_id AS new_session_id,
    if(earlier.event_no IS NULL, 'added', 'renumbered') AS change_kind
FROM repaired
LEFT JOIN visitor_timelines AS earlier USING (metadata_filename, metadata_file_row_number)
WHERE change_kind = 'added' OR old_session_id <> new_session_id
