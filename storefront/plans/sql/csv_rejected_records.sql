SELECT file_path, record_no, dataset, verdict AS reason, column_name, record_text
FROM checked_records
WHERE verdict IN ('field_count', 'bad_number')
