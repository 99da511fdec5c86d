WITH placed AS (
    SELECT row_number() OVER () AS order_row, order_id, user_id, created_at_ts AS order_ts
    FROM stg_orders
)
SELECT
    order_id, placed.user_id, order_ts,
    count(event_ts) AS touches,
    first(traffic_source ORDER BY event_ts, traffic_source) AS first_source,
    last(traffic_source ORDER BY event_ts, traffic_source) AS last_source,
    max(event_ts) AS last_touch_ts
FROM placed
LEFT JOIN (FROM batch_events WHERE traffic_source IS NOT NULL) AS views
    ON views.user_id = placed.user_id
    AND event_ts BETWEEN order_ts - INTERVAL 168 HOUR AND order_ts
GROUP BY order_row, order_id, placed.user_id, order_ts
