SELECT * EXCLUDE (metadata_file_row_number, event_no, session_no) FROM visitor_timelines
