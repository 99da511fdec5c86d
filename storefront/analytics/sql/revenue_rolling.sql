WITH items AS MATERIALIZED (FROM kept_items),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS report_day
    FROM items
)
SELECT
    report_day,
    coalesce(sum(price) FILTER (order_date = report_day), 0)::DOUBLE AS revenue,
    coalesce(sum(price) FILTER (order_date > report_day - 7), 0)::DOUBLE AS revenue_7d,
    coalesce(sum(price), 0)::DOUBLE AS revenue_28d,
    count(DISTINCT user_id) AS buyers_28d
FROM calendar
LEFT JOIN items ON order_date BETWEEN report_day - 27 AND report_day
GROUP BY report_day
