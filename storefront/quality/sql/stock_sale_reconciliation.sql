WITH mentions AS (
    SELECT inventory_item_id, product_id, order_id, true AS is_item FROM kept_items
    UNION ALL BY NAME
    SELECT inventory_item_id, product_id, sold_at, false AS is_item FROM stg_inventory_items
)
SELECT
    inventory_item_id,
    count(*) FILTER (is_item) AS item_rows,
    count(*) FILTER (NOT is_item) AS unit_rows,
    CASE
        WHEN unit_rows = 0 THEN 'unknown_unit'
        WHEN count(DISTINCT order_id) > 1 THEN 'sold_twice'
        WHEN count(DISTINCT product_id) > 1 THEN 'other_product'
        WHEN count(sold_at) = 0 THEN 'still_in_stock'
    END AS problem
FROM mentions
WHERE inventory_item_id IS NOT NULL
GROUP BY inventory_item_id
HAVING item_rows > 0 AND problem IS NOT NULL
