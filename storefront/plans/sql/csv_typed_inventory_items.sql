SELECT
    v[1]::BIGINT AS id, v[2]::BIGINT AS product_id, v[3] AS created_at, v[4] AS sold_at,
    v[5]::DOUBLE AS cost, v[6] AS product_category, v[7] AS product_name, v[8] AS product_brand,
    v[9]::DOUBLE AS product_retail_price, v[10] AS product_department, v[11] AS product_sku,
    v[12]::BIGINT AS product_distribution_center_id
FROM checked_records
WHERE dataset = 'inventory_items' AND verdict = 'accepted'
