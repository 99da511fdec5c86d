SELECT
    v[1]::BIGINT AS order_id, v[2]::BIGINT AS user_id, v[3] AS status, v[4] AS gender,
    v[5] AS created_at, v[6] AS returned_at, v[7] AS shipped_at, v[8] AS delivered_at,
    v[9]::BIGINT AS num_of_item
FROM checked_records
WHERE dataset = 'orders' AND verdict = 'accepted'
