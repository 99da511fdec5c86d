WITH payloads AS (
    SELECT ingested_at, try_cast(event_data AS JSON) AS payload FROM raw_clickstream
),
entries AS (
    SELECT ingested_at, payload, unnest(json_keys(payload)) AS payload_key
    FROM payloads
    WHERE json_type(payload) = 'OBJECT'
),
typed AS (
    SELECT
        ingested_at,
        payload_key,
        CASE json_type(payload -> payload_key)
            WHEN 'NULL' THEN 'null'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            ELSE if((payload ->> payload_key) = 'NaN', 'null', 'number')
        END AS json_type,
        payload_key IN (SELECT column_name FROM declared_columns WHERE dataset = 'events')
            AS declared
    FROM entries
)
SELECT
    payload_key, json_type, declared,
    count(*) AS row_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM typed
GROUP BY ALL
