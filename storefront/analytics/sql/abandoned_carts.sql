WITH events AS MATERIALIZED (FROM session_events),
last_carts AS (
    SELECT DISTINCT ON (enhanced_session_id) enhanced_session_id, event_no, event_ts, event_action
    FROM events
    WHERE event_action IN ('cart', 'purchase')
    ORDER BY event_no DESC
)
SELECT
    enhanced_session_id, last_carts.event_ts AS cart_ts, page_url AS product_page, summary.user_id,
    (SELECT min(email) FROM raw_users WHERE id::VARCHAR = summary.user_id) AS email
FROM last_carts
ASOF LEFT JOIN (FROM events WHERE event_action = 'product') USING (enhanced_session_id, event_no)
JOIN session_summary AS summary USING (enhanced_session_id)
WHERE last_carts.event_action = 'cart'
