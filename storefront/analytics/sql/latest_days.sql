SELECT
    'fct_daily_sales' AS model_name,
    (row_number() OVER (ORDER BY sales_date DESC NULLS FIRST))::INT AS day_rank,
    sales_date AS report_day, total_orders, unique_customers, previous_day_orders
FROM fct_daily_sales
QUALIFY day_rank <= 30
UNION ALL BY NAME
SELECT
    'fct_revenue_performance' AS model_name,
    (row_number() OVER (ORDER BY report_date DESC NULLS FIRST))::INT AS day_rank,
    report_date AS report_day, total_orders, net_revenue, return_rate_pct
FROM fct_revenue_performance
QUALIFY day_rank <= 30
