SELECT order_id, product_id, sale_price, product_cost, user_lat, user_lng, dc_lat, dc_lng, dc_name
FROM shipments
