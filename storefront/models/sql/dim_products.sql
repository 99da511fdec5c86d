SELECT
    product_id, product_name, product_category, product_brand, retail_price, department,
    dc_name AS dispatch_center_name
FROM stg_products
LEFT JOIN stg_distribution_centers USING (dc_id)
