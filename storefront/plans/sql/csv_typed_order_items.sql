SELECT
    v[1]::BIGINT AS id, v[2]::BIGINT AS order_id, v[3]::BIGINT AS user_id,
    v[4]::BIGINT AS product_id, v[5]::BIGINT AS inventory_item_id, v[6] AS status,
    v[7] AS created_at, v[8] AS shipped_at, v[9] AS delivered_at, v[10] AS returned_at,
    v[11]::DOUBLE AS sale_price, file_path, record_no
FROM checked_records
WHERE dataset = 'order_items' AND verdict = 'accepted'
