SELECT *, count(*) AS n_records
FROM (
    SELECT * FROM primary_keys WHERE row_key IS NULL
    UNION ALL SELECT 'stg_users', 'email', id FROM raw_users WHERE email IS NULL
    UNION ALL SELECT 'stg_orders', 'user_id', order_id FROM raw_orders WHERE user_id IS NULL
    UNION ALL
    SELECT 'stg_inventory_items', 'product_id', id FROM raw_inventory_items WHERE product_id IS NULL
)
GROUP BY ALL
