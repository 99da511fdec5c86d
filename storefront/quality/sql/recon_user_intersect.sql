SELECT user_id FROM raw_orders INTERSECT SELECT id FROM raw_users
