WITH keys (model_name, column_name) AS (
    VALUES
        ('stg_users', 'user_id'), ('stg_orders', 'order_id'), ('stg_order_items', 'order_item_id'),
        ('stg_products', 'product_id'), ('stg_inventory_items', 'inventory_item_id'),
        ('stg_distribution_centers', 'dc_id')
),
tests AS (
    SELECT *, unnest(['unique', 'not_null']) AS test_name FROM keys
    UNION ALL
    VALUES
        ('stg_users', 'email', 'not_null'),
        ('stg_orders', 'user_id', 'not_null'),
        ('stg_inventory_items', 'product_id', 'not_null'),
        ('stg_orders', 'user_id', 'relationships'),
        ('stg_products', 'dc_id', 'relationships'),
        ('stg_inventory_items', 'product_id', 'relationships'),
        ('stg_order_items', 'item_status', 'accepted_values'),
        ('int_customer_orders', 'lifetime_revenue', 'non_negative')
),
found AS (
    SELECT model_name, column_name, 'unique' AS test_name FROM dq_unique
    UNION ALL
    SELECT model_name, column_name, unnest(repeat(['not_null'], n_records)) FROM dq_not_null
    UNION ALL
    SELECT model_name, column_name, 'relationships' FROM dq_relationships
    UNION ALL
    SELECT 'stg_order_items', 'item_status', 'accepted_values' FROM dq_accepted_values
    UNION ALL
    SELECT 'int_customer_orders', 'lifetime_revenue', 'non_negative' FROM dq_non_negative_revenue
)
SELECT tests.*, count(found.test_name) AS failures, count(found.test_name) = 0 AS passed
FROM tests
LEFT JOIN found USING (model_name, column_name, test_name)
GROUP BY ALL
