SELECT
    metadata_filename, count(*) AS row_count, min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM raw_clickstream
WHERE ingested_at >= (SELECT max(ingested_at) - INTERVAL 1 HOUR FROM raw_clickstream)
GROUP BY ALL
