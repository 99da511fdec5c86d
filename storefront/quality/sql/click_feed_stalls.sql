WITH silences AS (
    SELECT
        ingested_at AS last_load_at,
        lead(ingested_at) OVER (ORDER BY ingested_at) AS resumed_at,
        coalesce(resumed_at, TIMESTAMP '2025-01-02') AS ended_at
    FROM (SELECT DISTINCT ingested_at FROM raw_clickstream WHERE ingested_at <= '2025-01-02')
)
SELECT
    last_load_at,
    resumed_at,
    date_sub('second', last_load_at, ended_at) AS silent_seconds,
    count(event_ts) AS events_meanwhile
FROM (FROM silences WHERE ended_at - last_load_at > INTERVAL 1 HOUR)
LEFT JOIN (FROM click_events WHERE ingested_at <= '2025-01-02')
    ON last_load_at < event_ts AND event_ts < ended_at
GROUP BY ALL
