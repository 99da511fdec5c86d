WITH batch AS (
    SELECT event_id, min(event_ts) AS batch_ts, count(*) AS exported FROM batch_events GROUP BY ALL
),
stream AS (
    SELECT event_id, min(event_ts) AS stream_ts, count(*) AS sent FROM click_events GROUP BY ALL
)
SELECT
    least(batch_ts, stream_ts)::DATE AS event_date,
    count(exported + sent) AS in_both,
    count(*) FILTER (sent IS NULL) AS batch_only,
    count(*) FILTER (exported IS NULL) AS stream_only,
    count(*) FILTER (sent > 1) AS resent
FROM batch
FULL JOIN stream USING (event_id)
WHERE event_id IS NOT NULL
GROUP BY ALL
