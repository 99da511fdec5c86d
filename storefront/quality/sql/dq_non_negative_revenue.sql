SELECT id AS user_id, revenue::DOUBLE AS lifetime_revenue
FROM raw_users
JOIN (SELECT user_id AS id, sum(price) AS revenue FROM kept_items GROUP BY ALL) USING (id)
WHERE revenue < 0
