WITH ids AS (
    SELECT order_id FROM raw_orders UNION SELECT order_id FROM raw_order_items
),
facts AS (
    SELECT
        order_id,
        (SELECT count(*) FROM raw_orders WHERE order_id = ids.order_id) AS header_rows,
        (SELECT count(*) FROM raw_order_items WHERE order_id = ids.order_id) AS item_rows,
        (SELECT max(num_of_item) FROM raw_orders WHERE order_id = ids.order_id) AS declared_items,
        order_id IN (
            SELECT order_id
            FROM raw_orders AS headers
            JOIN raw_order_items AS items USING (order_id)
            WHERE headers.user_id IS DISTINCT FROM items.user_id
        ) AS user_differs
    FROM ids
    WHERE order_id IS NOT NULL
)
SELECT
    * EXCLUDE (user_differs),
    CASE
        WHEN header_rows = 0 THEN 'no_header'
        WHEN item_rows = 0 THEN 'no_items'
        WHEN header_rows > 1 THEN 'repeated_header'
        WHEN declared_items IS DISTINCT FROM item_rows THEN 'count_differs'
        WHEN user_differs THEN 'user_differs'
    END AS problem
FROM facts
WHERE problem IS NOT NULL
