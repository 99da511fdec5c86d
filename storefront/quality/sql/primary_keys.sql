SELECT 'stg_users' AS model_name, 'user_id' AS column_name, id AS row_key FROM raw_users
UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM raw_orders
UNION ALL SELECT 'stg_order_items', 'order_item_id', id FROM raw_order_items
UNION ALL SELECT 'stg_products', 'product_id', id FROM raw_products
UNION ALL SELECT 'stg_inventory_items', 'inventory_item_id', id FROM raw_inventory_items
UNION ALL SELECT 'stg_distribution_centers', 'dc_id', id FROM raw_distribution_centers
