SELECT *, sale_price::DECIMAL(18, 2) AS price, created_at_ts::DATE AS order_date
FROM stg_order_items
WHERE item_status NOT IN ('Cancelled', 'Returned')
