WITH units AS (
    SELECT inventory_item_id, dc_id FROM stg_inventory_items
),
placed_units AS (
    SELECT inventory_item_id FROM units JOIN stg_distribution_centers USING (dc_id)
),
checked AS (
    SELECT
        order_item_id, order_id, sale_price,
        CASE
            WHEN (inventory_item_id IN (SELECT inventory_item_id FROM units)) IS NOT TRUE
                THEN 'unit'
            WHEN (inventory_item_id IN (SELECT inventory_item_id FROM placed_units)) IS NOT TRUE
                THEN 'center'
            WHEN (user_id IN (SELECT id FROM raw_users)) IS NOT TRUE
                THEN 'user'
        END AS missing_link
    FROM stg_order_items
)
SELECT * FROM checked WHERE missing_link IS NOT NULL
