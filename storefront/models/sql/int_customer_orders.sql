WITH accounts AS (
    SELECT row_number() OVER () AS account_row, user_id, first_name, last_name, email, age, country
    FROM stg_users
),
totals AS (
    SELECT
        accounts.*,
        min(created_at_ts) AS first_order_ts,
        max(created_at_ts) AS last_order_ts,
        count(DISTINCT order_id) AS total_orders,
        coalesce(sum(price), 0) AS revenue,
        count(price) AS priced_items
    FROM accounts
    LEFT JOIN kept_items USING (user_id)
    GROUP BY ALL
)
SELECT
    totals.* EXCLUDE (account_row, revenue, priced_items),
    revenue::DOUBLE AS lifetime_revenue,
    revenue::DOUBLE / greatest(priced_items, 1) AS average_order_value,
    customer_segment
FROM totals
ASOF JOIN value_segments ON revenue >= least_revenue
