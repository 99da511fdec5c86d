SELECT
    product_category,
    day::DATE AS forecast_date,
    count(*) FILTER (sold_at::DATE = day) AS actual_units,
    count(*) FILTER (sold_at::DATE BETWEEN '2024-11-06' AND '2024-12-03') / 28 AS baseline_units
FROM stg_inventory_items,
    generate_series(DATE '2024-12-04', DATE '2024-12-31', INTERVAL 1 DAY) AS calendar (day)
WHERE product_category IS NOT NULL
GROUP BY product_category, day
HAVING min(sold_at) < '2024-12-04'
