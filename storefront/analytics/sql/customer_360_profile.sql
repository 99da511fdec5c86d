SELECT
    user_id,
    (SELECT count(DISTINCT order_id) FROM raw_orders WHERE user_id = accounts.user_id)
        AS orders_placed,
    lifetime_revenue,
    customer_segment,
    (SELECT count(*) FROM raw_order_items WHERE user_id = accounts.user_id AND status = 'Returned')
        AS returned_items,
    browsing.*
FROM
    (SELECT DISTINCT user_id, lifetime_revenue, customer_segment FROM int_customer_orders)
        AS accounts,
    LATERAL (
        SELECT
            count(*) AS click_events, count(DISTINCT enhanced_session_id) AS sessions,
            max(event_ts) AS last_seen_ts
        FROM visitor_timelines AS events
        WHERE events.user_id = accounts.user_id::VARCHAR
    ) AS browsing
WHERE user_id IS NOT NULL
