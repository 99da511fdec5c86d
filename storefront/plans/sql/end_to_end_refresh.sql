WITH raw_users AS MATERIALIZED (FROM csv_typed_users),
raw_orders AS MATERIALIZED (FROM csv_typed_orders),
raw_order_items AS MATERIALIZED (FROM csv_typed_order_items),
raw_products AS MATERIALIZED (FROM csv_typed_products),
raw_inventory_items AS MATERIALIZED (FROM csv_typed_inventory_items),
raw_distribution_centers AS MATERIALIZED (FROM csv_typed_distribution_centers),
raw_clickstream AS MATERIALIZED (FROM click_file_lines WHERE is_event)
SELECT model_sizes.*, count(*) FILTER (NOT passed) AS failed_tests
FROM model_sizes
LEFT JOIN quality_test_suite USING (model_name)
GROUP BY ALL
