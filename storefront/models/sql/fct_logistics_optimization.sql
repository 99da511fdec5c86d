SELECT
    order_id, product_id, sale_price, product_cost, user_lat, user_lng, dc_lat, dc_lng, dc_name,
    distance_km, shipping::DOUBLE AS estimated_shipping_cost, margin::DOUBLE AS net_profit_margin
FROM shipments
