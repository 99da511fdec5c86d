WITH days AS (
    SELECT
        user_id, order_date,
        coalesce(sum(sum(price)) OVER (PARTITION BY user_id ORDER BY order_date), 0) AS spent
    FROM purchases
    GROUP BY user_id, order_date
),
entries AS (
    FROM days
    ASOF JOIN value_segments ON spent >= least_revenue
    QUALIFY customer_segment
        IS DISTINCT FROM lag(customer_segment) OVER (PARTITION BY user_id ORDER BY order_date)
)
SELECT
    user_id, order_date AS valid_from,
    lead(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS valid_to,
    customer_segment, spent::DOUBLE AS revenue_at_entry
FROM entries
