WITH typed AS (
    SELECT
        id, order_id, user_id, product_id, inventory_item_id, status, sale_price,
        try_cast(regexp_replace(trim(COLUMNS('_at$')), '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    FROM raw_order_items
)
SELECT
    id AS order_item_id, order_id, user_id, product_id, inventory_item_id, status AS item_status,
    created_at AS created_at_ts, shipped_at, delivered_at, returned_at, sale_price
FROM typed
