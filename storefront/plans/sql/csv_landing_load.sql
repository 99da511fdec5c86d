SELECT
    file_path, dataset,
    count(*) FILTER (verdict <> 'header') AS rows_parsed,
    count(*) FILTER (verdict = 'accepted') AS rows_loaded,
    count(*) FILTER (verdict IN ('field_count', 'bad_number')) AS rows_rejected,
    sum(if(verdict = 'accepted', len(v) - list_count(v), 0))::BIGINT AS null_fields
FROM checked_records
GROUP BY ALL
