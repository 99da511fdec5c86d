SELECT
    id AS event_id, user_id, session_id AS raw_session_id,
    try_cast(regexp_replace(trim(created_at), '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        AS event_ts,
    event_type AS event_action, uri AS page_url, browser, traffic_source
FROM raw_events
