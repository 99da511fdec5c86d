SELECT
    v[1]::BIGINT AS id, v[2] AS first_name, v[3] AS last_name, v[4] AS email, v[5]::BIGINT AS age,
    v[6] AS gender, v[7] AS state, v[8] AS street_address, v[9] AS postal_code, v[10] AS city,
    v[11] AS country, v[12]::DOUBLE AS latitude, v[13]::DOUBLE AS longitude,
    v[14] AS traffic_source, v[15] AS created_at
FROM checked_records
WHERE dataset = 'users' AND verdict = 'accepted'
