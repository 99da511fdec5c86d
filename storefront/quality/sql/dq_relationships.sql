SELECT
    'stg_orders' AS model_name, 'user_id' AS column_name, order_id AS row_key,
    user_id AS missing_value
FROM raw_orders
WHERE user_id IS NOT NULL AND NOT EXISTS (FROM raw_users WHERE id = user_id)
UNION ALL
SELECT 'stg_products', 'dc_id', product_id, dc_id
FROM stg_products
WHERE dc_id IS NOT NULL AND NOT EXISTS (FROM raw_distribution_centers WHERE id = dc_id)
UNION ALL
SELECT 'stg_inventory_items', 'product_id', inventory_item_id, product_id
FROM stg_inventory_items
WHERE product_id IS NOT NULL AND NOT EXISTS (FROM raw_products WHERE id = product_id)
