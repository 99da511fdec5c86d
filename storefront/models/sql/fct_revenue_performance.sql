WITH days AS (
    SELECT
        created_at_ts::DATE::TIMESTAMP AS report_date,
        sum(if(item_status NOT IN ('Cancelled', 'Returned'), sale_price, 0)::DECIMAL(18, 2))
            AS gross,
        sum(if(item_status = 'Returned', sale_price, 0)::DECIMAL(18, 2)) AS returned,
        count(DISTINCT order_id) AS total_orders
    FROM stg_order_items
    GROUP BY ALL
)
SELECT
    report_date, gross::DOUBLE AS gross_revenue, returned::DOUBLE AS returned_value, total_orders,
    (gross - returned)::DOUBLE AS net_revenue,
    if(gross > 0, 100 * returned::DOUBLE / gross::DOUBLE, 0) AS return_rate_pct
FROM days
