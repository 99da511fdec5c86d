SELECT
    id AS inventory_item_id, product_id, product_distribution_center_id AS dc_id, cost,
    product_category, product_name, product_brand, product_retail_price, product_department,
    product_sku,
    try_cast(regexp_replace(trim(COLUMNS('_at$')), '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
FROM raw_inventory_items
