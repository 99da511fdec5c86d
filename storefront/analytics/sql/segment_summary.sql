SELECT
    country, customer_segment,
    count(*) AS customers,
    sum(total_orders)::BIGINT AS total_orders,
    sum(lifetime_revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
    median(lifetime_revenue) AS median_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS customer_share
FROM int_customer_orders
GROUP BY country, customer_segment
