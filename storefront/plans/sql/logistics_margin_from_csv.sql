WITH raw_users AS MATERIALIZED (FROM csv_typed_users),
raw_order_items AS MATERIALIZED (FROM csv_typed_order_items),
raw_inventory_items AS MATERIALIZED (FROM csv_typed_inventory_items),
raw_distribution_centers AS MATERIALIZED (FROM csv_typed_distribution_centers)
SELECT * FROM fct_logistics_optimization
