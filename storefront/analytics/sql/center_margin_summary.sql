SELECT
    dc_name, (floor(distance_km / 500) * 500)::INT AS band_km,
    count(*) AS item_count, count(*) FILTER (margin < 0) AS loss_items,
    sum(sale_price::DECIMAL(18, 2))::DOUBLE AS revenue, sum(shipping)::DOUBLE AS shipping_cost,
    sum(margin)::DOUBLE AS net_margin, avg(distance_km) AS mean_distance_km
FROM shipments
GROUP BY ALL
