SELECT
    enhanced_session_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    date_diff('second', min(event_ts), max(event_ts)) AS duration_seconds,
    count(*) AS event_count,
    first(page_url ORDER BY event_no) AS entry_page,
    last(page_url ORDER BY event_no) AS exit_page,
    coalesce(last(user_id ORDER BY event_no) FILTER (user_id NOT IN ('anonymous', '')), 'anonymous')
        AS user_id,
    count(*) FILTER (event_action = 'purchase') > 0 AS purchased
FROM session_events
GROUP BY enhanced_session_id
