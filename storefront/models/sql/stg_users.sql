SELECT
    id AS user_id, first_name, last_name, email, age, gender, state, street_address, postal_code,
    city, country, latitude AS user_lat, longitude AS user_lng, traffic_source,
    try_cast(regexp_replace(trim(created_at), '(Z| UTC|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        AS created_at
FROM raw_users
