WITH merged AS MATERIALIZED (FROM order_items_upsert),
old_and_new AS (
    FROM stg_order_items
    UNION ALL
    (WITH raw_order_items AS (FROM merged) FROM stg_order_items)
),
touched AS (
    SELECT created_at_ts::DATE AS day
    FROM old_and_new
    WHERE order_item_id IN (SELECT id FROM merged WHERE merge_action <> 'untouched')
)
SELECT *, EXISTS (FROM touched WHERE day IS NOT DISTINCT FROM report_date) AS refreshed
FROM (WITH raw_order_items AS (FROM merged) FROM fct_revenue_performance)
