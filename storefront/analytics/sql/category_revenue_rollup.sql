WITH catalogue AS (
    SELECT DISTINCT ON (id) id AS product_id, department, category, brand
    FROM raw_products
    ORDER BY department NULLS LAST, category NULLS LAST, brand NULLS LAST
),
totals AS (
    SELECT
        (3 - grouping(department) - grouping(category) - grouping(brand))::INT AS rollup_level,
        department, category, brand,
        count(*) AS item_count,
        count(DISTINCT order_id) AS total_orders,
        sum(sale_price::DECIMAL(18, 2)) FILTER (status NOT IN ('Cancelled', 'Returned')) AS gross,
        sum(sale_price::DECIMAL(18, 2)) FILTER (status = 'Returned') AS returned
    FROM raw_order_items
    LEFT JOIN catalogue USING (product_id)
    GROUP BY ROLLUP (department, category, brand)
)
SELECT
    * EXCLUDE (gross, returned),
    coalesce(gross, 0)::DOUBLE AS gross_revenue,
    coalesce(returned, 0)::DOUBLE AS returned_value,
    if(gross_revenue > 0, 100 * returned_value / gross_revenue, 0) AS return_rate_pct
FROM totals
WHERE item_count > 0
