WITH payloads AS (
    SELECT *, try_cast(event_data AS JSON) AS payload FROM raw_clickstream
),
fields AS (
    SELECT
        *,
        nullif(payload ->> 'id', 'NaN') AS id_text,
        nullif(payload ->> 'user_id', 'NaN') AS user_text,
        trim(payload ->> 'created_at') AS time_text
    FROM payloads
    WHERE json_type(payload) = 'OBJECT'
)
SELECT
    CASE
        WHEN regexp_full_match(
            id_text, if(json_type(payload, 'id') = 'VARCHAR', '\d+', '-?\d+(\.0+)?')
        ) THEN try_cast(id_text AS BIGINT)
    END AS event_id,
    CASE
        WHEN user_text IS NULL THEN 'anonymous'
        WHEN json_type(payload, 'user_id') = 'DOUBLE' THEN regexp_replace(user_text, '\.0+$', '')
        ELSE user_text
    END AS user_id,
    nullif(payload ->> 'session_id', 'NaN') AS raw_session_id,
    try_cast(regexp_replace(time_text, '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS event_ts,
    nullif(payload ->> 'event_type', 'NaN') AS event_action,
    nullif(payload ->> 'uri', 'NaN') AS page_url,
    nullif(payload ->> 'browser', 'NaN') AS browser,
    metadata_filename, metadata_file_row_number, ingested_at
FROM fields
