SELECT
    dc_id, product_category, created_at::DATE AS came, sold_at::DATE AS went,
    coalesce(cost, 0)::DECIMAL(18, 2) AS cost
FROM stg_inventory_items
WHERE created_at IS NOT NULL AND (sold_at IS NULL OR sold_at >= created_at)
