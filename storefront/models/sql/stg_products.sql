SELECT * RENAME (
    id AS product_id, cost AS product_cost, category AS product_category, name AS product_name,
    brand AS product_brand, distribution_center_id AS dc_id
)
FROM raw_products
