WITH trails AS (
    SELECT list(coalesce(event_action, '(none)') ORDER BY event_no) AS actions
    FROM session_events
    GROUP BY enhanced_session_id
),
pairs AS (
    SELECT unnest(['(start)'] || actions) AS from_action, unnest(actions || ['(exit)']) AS to_action
    FROM trails
)
SELECT *, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS share
FROM pairs
GROUP BY from_action, to_action
