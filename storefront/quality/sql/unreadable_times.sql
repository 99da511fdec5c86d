WITH click_times AS (
    SELECT nullif(payload ->> 'created_at', 'NaN') AS created_at
    FROM (SELECT try_cast(event_data AS JSON) AS payload FROM raw_clickstream)
    WHERE json_type(payload) = 'OBJECT'
),
times AS (
    SELECT 'raw_users' AS table_name, COLUMNS('_at$') FROM raw_users
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, COLUMNS('_at$') FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, COLUMNS('_at$') FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'raw_inventory_items' AS table_name, COLUMNS('_at$') FROM raw_inventory_items
    UNION ALL BY NAME
    SELECT 'raw_clickstream' AS table_name, created_at FROM click_times
)
SELECT table_name, column_name, count(*) AS n_records, max(time_text) AS example
FROM (UNPIVOT times ON COLUMNS('_at$') INTO NAME column_name VALUE time_text)
WHERE
    try_cast(regexp_replace(trim(time_text), '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) IS NULL
GROUP BY ALL
