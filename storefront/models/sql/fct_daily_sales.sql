SELECT
    created_at_ts::DATE::TIMESTAMP AS sales_date,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT user_id) AS unique_customers,
    sum(item_count)::BIGINT AS total_items_sold,
    count(*) FILTER (order_status = 'Returned') AS total_returns,
    lag(total_orders) OVER (ORDER BY sales_date NULLS LAST) AS previous_day_orders
FROM stg_orders
GROUP BY sales_date
