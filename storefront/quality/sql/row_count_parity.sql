SELECT *, journey_rows = sessionized_rows AS journey_matches
FROM (
    SELECT
        (SELECT count(*) FROM raw_clickstream) AS raw_rows,
        (SELECT count(*) FROM stg_clickstream) AS staged_rows,
        (SELECT count(*) FROM int_sessionized_events) AS sessionized_rows,
        (SELECT count(*) FROM fct_clickstream_sessions) AS journey_rows,
        (SELECT count(*) FROM raw_users) AS user_rows,
        (SELECT count(*) FROM int_customer_orders) AS customer_rows
)
