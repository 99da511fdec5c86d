WITH counts (model_name, row_count) AS (
    SELECT 'stg_users', count(*) FROM stg_users
    UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_products', count(*) FROM stg_products
    UNION ALL SELECT 'stg_inventory_items', count(*) FROM stg_inventory_items
    UNION ALL SELECT 'stg_distribution_centers', count(*) FROM stg_distribution_centers
    UNION ALL SELECT 'stg_clickstream', count(*) FROM stg_clickstream
    UNION ALL SELECT 'int_sessionized_events', count(*) FROM int_sessionized_events
    UNION ALL SELECT 'int_customer_orders', count(*) FROM int_customer_orders
    UNION ALL SELECT 'int_order_logistics_joined', count(*) FROM int_order_logistics_joined
    UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'fct_clickstream_sessions', count(*) FROM fct_clickstream_sessions
    UNION ALL SELECT 'fct_daily_sales', count(*) FROM fct_daily_sales
    UNION ALL SELECT 'fct_revenue_performance', count(*) FROM fct_revenue_performance
    UNION ALL SELECT 'fct_logistics_optimization', count(*) FROM fct_logistics_optimization
)
SELECT
    model_name,
    if(regexp_matches(model_name, '^(dim_|fct_|int_customer)'), 'table', 'view') AS materialization,
    row_count
FROM counts
