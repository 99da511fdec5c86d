SELECT * FROM kept_items WHERE user_id IS NOT NULL AND order_date IS NOT NULL
