SELECT
    (SELECT count(*) FROM raw_orders) AS order_rows,
    count(id) AS joined_rows,
    count(*) - count(id) AS unmatched_rows
FROM raw_orders
LEFT JOIN raw_users ON id = user_id
