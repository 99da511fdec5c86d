SELECT
    v[1]::BIGINT AS id, v[2]::DOUBLE AS cost, v[3] AS category, v[4] AS name, v[5] AS brand,
    v[6]::DOUBLE AS retail_price, v[7] AS department, v[8] AS sku,
    v[9]::BIGINT AS distribution_center_id
FROM checked_records
WHERE dataset = 'products' AND verdict = 'accepted'
