SELECT
    if(
        regexp_matches(session_id, '[^\s\pZ]'),
        regexp_replace(session_id, '[^\pL\pN_-]', '_', 'g'),
        concat('unknown_', id)
    ) AS safe_session_id,
    *
FROM raw_events
