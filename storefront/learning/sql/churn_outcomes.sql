SELECT
    user_id,
    (DATE '2024-07-01' - max(order_date) FILTER (order_date < '2024-07-01'))::INT AS recency_days,
    NOT bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31') AS churned
FROM purchases
GROUP BY user_id
HAVING min(order_date) < '2024-07-01'
