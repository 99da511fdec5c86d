WITH units AS (
    SELECT
        *,
        (
            SELECT count(*)
            FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS calendar (day)
            WHERE day >= came AND (went IS NULL OR day < went)
        ) AS days_held
    FROM stock_periods
)
SELECT
    dc_id, product_category,
    count(*) FILTER (year(went) = 2024) AS units_sold,
    coalesce(sum(cost) FILTER (year(went) = 2024), 0)::DOUBLE AS cost_of_goods,
    sum(cost * days_held)::DOUBLE / 366 AS average_stock_value,
    if(average_stock_value > 0, cost_of_goods / average_stock_value, NULL) AS turnover
FROM units
GROUP BY dc_id, product_category
