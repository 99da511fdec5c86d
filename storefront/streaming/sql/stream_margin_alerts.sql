SELECT
    order_item_id, order_id, product_id, dc_name, sale_price, distance_km,
    shipping::DOUBLE AS estimated_shipping_cost, margin::DOUBLE AS net_profit_margin
FROM shipments
WHERE margin < 0
