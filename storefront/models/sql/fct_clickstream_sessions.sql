SELECT
    event_id, enhanced_session_id, event_ts, event_action, page_url, browser,
    dim_customers.user_id, full_name AS customer_name, email
FROM visitor_timelines
LEFT JOIN dim_customers ON dim_customers.user_id::VARCHAR = visitor_timelines.user_id
