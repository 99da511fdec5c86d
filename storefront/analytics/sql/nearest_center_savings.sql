WITH items AS MATERIALIZED (FROM shipments WHERE distance_km IS NOT NULL),
nearest AS (
    SELECT DISTINCT ON (user_lat, user_lng)
        user_lat, user_lng, name AS nearest_dc_name,
        2 * 6371.0088 * asin(sqrt(least(
            1,
            sin(radians(latitude - user_lat) / 2) ** 2
            + cos(radians(user_lat)) * cos(radians(latitude))
                * sin(radians(longitude - user_lng) / 2) ** 2
        ))) AS km,
        (2 + 0.05 * km)::DECIMAL(18, 2) AS cost
    FROM (SELECT DISTINCT user_lat, user_lng FROM items), raw_distribution_centers
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ORDER BY km, id NULLS LAST, name NULLS LAST
)
SELECT
    dc_name, nearest_dc_name, count(*) AS item_count, sum(shipping)::DOUBLE AS shipping_cost,
    sum(cost)::DOUBLE AS nearest_cost, sum(shipping - cost)::DOUBLE AS saving
FROM items
JOIN nearest USING (user_lat, user_lng)
GROUP BY ALL
