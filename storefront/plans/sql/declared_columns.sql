-- The columns of each CSV dataset, in file order.
WITH layouts (dataset, layout) AS (
    VALUES
        ('distribution_centers', ['id integer', 'name text', 'latitude float', 'longitude float']),
        ('events', [
            'id integer', 'user_id float', 'sequence_number integer', 'session_id text',
            'created_at text', 'ip_address text', 'city text', 'state text', 'postal_code text',
            'browser text', 'traffic_source text', 'uri text', 'event_type text'
        ]),
        ('inventory_items', [
            'id integer', 'product_id integer', 'created_at text', 'sold_at text', 'cost float',
            'product_category text', 'product_name text', 'product_brand text',
            'product_retail_price float', 'product_department text', 'product_sku text',
            'product_distribution_center_id integer'
        ]),
        ('order_items', [
            'id integer', 'order_id integer', 'user_id integer', 'product_id integer',
            'inventory_item_id integer', 'status text', 'created_at text', 'shipped_at text',
            'delivered_at text', 'returned_at text', 'sale_price float'
        ]),
        ('orders', [
            'order_id integer', 'user_id integer', 'status text', 'gender text', 'created_at text',
            'returned_at text', 'shipped_at text', 'delivered_at text', 'num_of_item integer'
        ]),
        ('products', [
            'id integer', 'cost float', 'category text', 'name text', 'brand text',
            'retail_price float', 'department text', 'sku text', 'distribution_center_id integer'
        ]),
        ('users', [
            'id integer', 'first_name text', 'last_name text', 'email text', 'age integer',
            'gender text', 'state text', 'street_address text', 'postal_code text', 'city text',
            'country text', 'latitude float', 'longitude float', 'traffic_source text',
            'created_at text'
        ])
)
SELECT
    dataset,
    place::INT AS column_position,
    split_part(entry, ' ', 1) AS column_name,
    nullif(split_part(entry, ' ', 2), 'text') AS number_type
FROM layouts, unnest(layout) WITH ORDINALITY AS entries (entry, place)
