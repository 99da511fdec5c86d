WITH trails AS (
    SELECT
        min(event_ts)::DATE AS session_date,
        string_agg(event_action ORDER BY event_no)
            FILTER (event_action IN ('product', 'cart', 'purchase')) AS trail
    FROM session_events
    GROUP BY enhanced_session_id
)
SELECT
    session_date,
    count(*) AS sessions,
    count(*) FILTER (trail LIKE '%product%') AS viewed,
    count(*) FILTER (trail LIKE '%product%cart%') AS carted,
    count(*) FILTER (trail LIKE '%product%cart%purchase%') AS purchased,
    purchased / sessions AS conversion_rate
FROM trails
GROUP BY session_date
