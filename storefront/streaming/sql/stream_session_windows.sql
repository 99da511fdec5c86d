SELECT
    raw_session_id,
    date_trunc('second', min(event_ts)) AS session_start,
    date_trunc('second', max(event_ts)) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (event_action = 'purchase') AS purchases
FROM visitor_timelines
WHERE raw_session_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY raw_session_id, session_no
