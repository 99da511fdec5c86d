-- The least revenue, in whole cents, that puts a customer into each segment.
SELECT *
FROM (
    VALUES (-9999999999999.99, 'Lead'), (0.01, 'Low Value'), (100.00, 'Medium Value'),
        (500.01, 'High Value')
) AS segments (least_revenue, customer_segment)
