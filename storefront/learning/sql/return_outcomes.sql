SELECT order_item_id, product_id, sale_price, item_status = 'Returned' AS returned
FROM stg_order_items
WHERE item_status IN ('Complete', 'Returned') AND created_at_ts >= '2024-07-01'
