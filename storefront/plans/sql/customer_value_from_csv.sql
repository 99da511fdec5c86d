WITH raw_users AS MATERIALIZED (FROM csv_typed_users),
raw_order_items AS MATERIALIZED (FROM csv_typed_order_items)
SELECT * FROM int_customer_orders
