SELECT
    event_id, coalesce(trunc(user_id)::HUGEINT::VARCHAR, 'anonymous') AS user_id, raw_session_id,
    event_ts, event_action, page_url, browser, 'batch' AS feed
FROM batch_events
UNION
SELECT event_id, user_id, raw_session_id, event_ts, event_action, page_url, browser, 'stream'
FROM click_events
WHERE NOT EXISTS (FROM raw_events WHERE id = event_id)
