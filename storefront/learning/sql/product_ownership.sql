SELECT user_id, product_id, min(order_date) < '2024-07-01' AS before_cut_off
FROM purchases
WHERE product_id IS NOT NULL
GROUP BY user_id, product_id
