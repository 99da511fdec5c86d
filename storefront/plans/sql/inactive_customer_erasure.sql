WITH entries (customer, active_at, kind) AS (
    SELECT user_id::VARCHAR, created_at, 'user' FROM stg_users
    UNION ALL SELECT user_id::VARCHAR, created_at_ts, 'order' FROM stg_orders
    UNION ALL SELECT user_id, event_ts, 'click' FROM click_events
    UNION ALL
    SELECT try_cast(user_id AS BIGINT)::VARCHAR, event_ts, 'event'
    FROM batch_events
    WHERE user_id = floor(user_id)
),
customers AS (
    SELECT
        customer,
        max(active_at) AS last_active_ts,
        last_active_ts < DATE '2024-07-01' AS inactive,
        count(*) FILTER (kind = 'event') AS events,
        count(*) FILTER (kind = 'click') AS clicks
    FROM entries
    GROUP BY customer
)
SELECT
    id AS user_id,
    if(inactive, NULL, first_name) AS first_name,
    if(inactive, NULL, last_name) AS last_name,
    if(inactive, NULL, email) AS email,
    if(inactive, NULL, street_address) AS street_address,
    last_active_ts,
    coalesce(inactive, false) AS erased,
    if(inactive, events, 0) AS events_erased,
    if(inactive, clicks, 0) AS clicks_erased
FROM raw_users
LEFT JOIN customers ON customer = id::VARCHAR
