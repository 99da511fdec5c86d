SELECT
    date_trunc('hour', event_ts) AS hour_start,
    event_action,
    count(*) AS event_count,
    count(*) FILTER (user_id NOT IN ('anonymous', '')) AS signed_in_events,
    count(*) FILTER (ingested_at > event_ts + INTERVAL 1 HOUR) AS late_events
FROM click_events
WHERE event_ts IS NOT NULL
GROUP BY ALL
