WITH typed AS (
    SELECT
        order_id, user_id, status, gender, num_of_item,
        try_cast(regexp_replace(trim(COLUMNS('_at$')), '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    FROM raw_orders
)
SELECT
    order_id, user_id, status AS order_status, gender AS customer_gender,
    created_at AS created_at_ts, returned_at, shipped_at, delivered_at, num_of_item AS item_count
FROM typed
