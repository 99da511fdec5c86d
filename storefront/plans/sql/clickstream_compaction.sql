SELECT
    ingested_at::DATE AS ingest_date, count(*) AS row_count,
    count(DISTINCT metadata_filename) AS source_files,
    sum(strlen(event_data))::BIGINT AS payload_bytes, max(ingested_at) AS last_ingested_at
FROM raw_clickstream
GROUP BY ALL
