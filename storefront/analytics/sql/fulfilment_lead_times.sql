WITH legs AS (
    SELECT
        dc_id, date_trunc('month', created_at_ts)::DATE AS order_month,
        date_diff('microsecond', created_at_ts, shipped_at) / 3600e6 AS dispatch,
        date_diff('microsecond', shipped_at, delivered_at) / 3600e6 AS transit
    FROM stg_order_items
    JOIN stg_inventory_items USING (inventory_item_id)
    WHERE shipped_at BETWEEN created_at_ts AND delivered_at
)
SELECT
    dc_id, order_month, count(*) AS item_count,
    quantile_cont(dispatch, 0.5) AS dispatch_p50, quantile_cont(dispatch, 0.9) AS dispatch_p90,
    quantile_cont(transit, 0.5) AS transit_p50, quantile_cont(transit, 0.9) AS transit_p90
FROM legs
GROUP BY ALL
