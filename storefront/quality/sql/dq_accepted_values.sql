SELECT status AS item_status, count(*) AS n_records
FROM raw_order_items
WHERE status NOT IN ('Shipped', 'Complete', 'Returned', 'Cancelled', 'Processing')
GROUP BY ALL
