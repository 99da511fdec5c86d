SELECT
    user_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, age, gender,
    state, city, country, user_lat, user_lng, traffic_source, created_at AS registration_date
FROM stg_users
