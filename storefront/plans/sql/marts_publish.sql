WITH layouts (model_name, column_name, column_position, column_type) AS (
    SELECT 'int_customer_orders', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM int_customer_orders)
    UNION ALL
    SELECT 'dim_customers', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM dim_customers)
    UNION ALL
    SELECT 'dim_products', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM dim_products)
    UNION ALL
    SELECT 'fct_clickstream_sessions', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM fct_clickstream_sessions)
    UNION ALL
    SELECT 'fct_daily_sales', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM fct_daily_sales)
    UNION ALL
    SELECT 'fct_revenue_performance', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM fct_revenue_performance)
    UNION ALL
    SELECT 'fct_logistics_optimization', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM fct_logistics_optimization)
),
contents (model_name, content) AS (
    SELECT 'int_customer_orders', to_json(m) FROM int_customer_orders AS m
    UNION ALL
    SELECT 'dim_customers', to_json(m) FROM dim_customers AS m
    UNION ALL
    SELECT 'dim_products', to_json(m) FROM dim_products AS m
    UNION ALL
    SELECT 'fct_clickstream_sessions', to_json(m) FROM fct_clickstream_sessions AS m
    UNION ALL
    SELECT 'fct_daily_sales', to_json(m) FROM fct_daily_sales AS m
    UNION ALL
    SELECT 'fct_revenue_performance', to_json(m) FROM fct_revenue_performance AS m
    UNION ALL
    SELECT 'fct_logistics_optimization', to_json(m) FROM fct_logistics_optimization AS m
)
SELECT
    model_name,
    column_name,
    column_position::INT AS column_position,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        WHEN 'HUGEINT' THEN 'bigint'
        ELSE lower(column_type)
    END AS data_type,
    count(content) AS row_count,
    count(content) - count(content ->> column_name) AS null_count,
    sum(try_cast(content ->> column_name AS DOUBLE)) FILTER (column_type = 'DOUBLE')
        AS control_total
FROM layouts
LEFT JOIN contents USING (model_name)
GROUP BY ALL
