SELECT
    items.*, units.cost AS product_cost, units.dc_id, user_lat, user_lng, dc_lat, dc_lng, dc_name,
    2 * 6371.0088 * atan2(sqrt(haversine), sqrt(abs(1 - haversine))) AS distance_km,
    (2 + 0.05 * distance_km)::DECIMAL(18, 2) AS shipping,
    sale_price::DECIMAL(18, 2) - units.cost::DECIMAL(18, 2) - shipping AS margin
FROM stg_order_items AS items
JOIN stg_inventory_items AS units USING (inventory_item_id)
JOIN stg_users USING (user_id)
JOIN stg_distribution_centers USING (dc_id),
LATERAL (
    SELECT
        sin(radians(dc_lat - user_lat) / 2) ** 2
        + cos(radians(user_lat)) * cos(radians(dc_lat)) * sin(radians(dc_lng - user_lng) / 2) ** 2
        AS haversine
)
