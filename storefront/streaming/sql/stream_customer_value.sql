WITH buyers AS (
    SELECT
        user_id, min(created_at_ts) AS first_order_ts, max(created_at_ts) AS last_order_ts,
        count(DISTINCT order_id) AS total_orders, coalesce(sum(price), 0) AS revenue
    FROM kept_items
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT buyers.* EXCLUDE (revenue), revenue::DOUBLE AS lifetime_revenue, customer_segment
FROM buyers
ASOF JOIN value_segments ON revenue >= least_revenue
