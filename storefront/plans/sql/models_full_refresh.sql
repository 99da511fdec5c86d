WITH layouts (model_name, names) AS (
    SELECT 'stg_users', list(column_name) FROM (DESCRIBE FROM stg_users)
    UNION ALL
    SELECT 'stg_orders', list(column_name) FROM (DESCRIBE FROM stg_orders)
    UNION ALL
    SELECT 'stg_order_items', list(column_name) FROM (DESCRIBE FROM stg_order_items)
    UNION ALL
    SELECT 'stg_products', list(column_name) FROM (DESCRIBE FROM stg_products)
    UNION ALL
    SELECT 'stg_inventory_items', list(column_name) FROM (DESCRIBE FROM stg_inventory_items)
    UNION ALL
    SELECT 'stg_distribution_centers', list(column_name)
    FROM (DESCRIBE FROM stg_distribution_centers)
    UNION ALL
    SELECT 'stg_clickstream', list(column_name) FROM (DESCRIBE FROM stg_clickstream)
    UNION ALL
    SELECT 'int_sessionized_events', list(column_name) FROM (DESCRIBE FROM int_sessionized_events)
    UNION ALL
    SELECT 'int_customer_orders', list(column_name) FROM (DESCRIBE FROM int_customer_orders)
    UNION ALL
    SELECT 'int_order_logistics_joined', list(column_name)
    FROM (DESCRIBE FROM int_order_logistics_joined)
    UNION ALL
    SELECT 'dim_customers', list(column_name) FROM (DESCRIBE FROM dim_customers)
    UNION ALL
    SELECT 'dim_products', list(column_name) FROM (DESCRIBE FROM dim_products)
    UNION ALL
    SELECT 'fct_clickstream_sessions', list(column_name)
    FROM (DESCRIBE FROM fct_clickstream_sessions)
    UNION ALL
    SELECT 'fct_daily_sales', list(column_name) FROM (DESCRIBE FROM fct_daily_sales)
    UNION ALL
    SELECT 'fct_revenue_performance', list(column_name) FROM (DESCRIBE FROM fct_revenue_performance)
    UNION ALL
    SELECT 'fct_logistics_optimization', list(column_name)
    FROM (DESCRIBE FROM fct_logistics_optimization)
)
SELECT model_sizes.*, array_to_string(names, ',') AS column_names
FROM model_sizes
JOIN layouts USING (model_name)
