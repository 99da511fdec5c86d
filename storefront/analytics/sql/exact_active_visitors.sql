WITH visits AS (
    SELECT event_ts::DATE AS day, raw_session_id, user_id, count(*) AS events
    FROM batch_events
    GROUP BY ALL
)
SELECT
    event_date,
    (sum(events) FILTER (day = event_date))::BIGINT AS event_count,
    count(DISTINCT raw_session_id) FILTER (day = event_date) AS visitors,
    count(DISTINCT raw_session_id) AS visitors_30d,
    count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT day AS event_date FROM visits)
JOIN visits ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date
