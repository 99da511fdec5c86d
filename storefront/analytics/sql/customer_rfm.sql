WITH buyers AS (
    SELECT
        user_id,
        (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(price), 0)::DOUBLE AS monetary,
        count(*) OVER () AS n
    FROM purchases
    GROUP BY user_id
)
SELECT
    * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INT AS m_score
FROM buyers
