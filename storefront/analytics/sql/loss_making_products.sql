SELECT
    dc_name,
    (row_number() OVER (PARTITION BY dc_name ORDER BY sum(margin), product_id))::INT AS loss_rank,
    product_id, count(*) AS item_count, sum(margin)::DOUBLE AS net_margin,
    sum(shipping)::DOUBLE AS shipping_cost
FROM shipments
WHERE product_id IS NOT NULL AND margin IS NOT NULL
GROUP BY dc_name, product_id
HAVING sum(margin) < 0
QUALIFY loss_rank <= 10
