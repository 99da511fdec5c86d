WITH events AS MATERIALIZED (FROM click_events)
SELECT
    metadata_filename, metadata_file_row_number, raw_session_id, user_id, event_ts AS cart_ts,
    (
        SELECT min(event_ts)
        FROM events
        WHERE event_action = 'purchase'
            AND raw_session_id = carts.raw_session_id
            AND event_ts BETWEEN carts.event_ts AND carts.event_ts + INTERVAL 30 MINUTE
    ) AS purchase_ts
FROM events AS carts
WHERE event_action = 'cart' AND raw_session_id IS NOT NULL AND event_ts IS NOT NULL
