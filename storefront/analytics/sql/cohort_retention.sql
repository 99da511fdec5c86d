WITH items AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM purchases
),
sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM items GROUP BY ALL
),
months AS (
    SELECT
        cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
        count(DISTINCT user_id) AS active_users, coalesce(sum(price), 0) AS spent
    FROM items
    GROUP BY ALL
)
SELECT
    cohort_month, months_since, cohort_size, active_users, active_users / cohort_size AS retention,
    spent::DOUBLE AS revenue,
    (sum(spent) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
        AS value_per_user
FROM months
JOIN sizes USING (cohort_month)
