WITH steps AS (
    SELECT enhanced_session_id, event_no, coalesce(event_action, '(none)') AS step
    FROM session_events
    QUALIFY
        step IS DISTINCT FROM lag(step) OVER (PARTITION BY enhanced_session_id ORDER BY event_no)
),
paths AS (
    SELECT string_agg(step, '>' ORDER BY event_no) AS journey_path
    FROM steps
    GROUP BY enhanced_session_id
)
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, journey_path))::INT AS path_rank,
    journey_path, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM paths
GROUP BY journey_path
QUALIFY path_rank <= 100
