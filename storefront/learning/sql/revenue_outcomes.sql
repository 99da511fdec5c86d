SELECT
    user_id,
    coalesce(sum(price) FILTER (order_date < '2024-07-01'), 0)::DOUBLE AS past_revenue,
    coalesce(sum(price) FILTER (order_date BETWEEN '2024-07-01' AND '2024-12-31'), 0)::DOUBLE
        AS actual_revenue
FROM purchases
GROUP BY user_id
HAVING min(order_date) < '2024-07-01'
