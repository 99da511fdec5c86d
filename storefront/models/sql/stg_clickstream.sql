SELECT * EXCLUDE (metadata_file_row_number) FROM click_events
