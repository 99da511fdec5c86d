WITH events AS (FROM click_events)
SELECT
    count(*) AS row_count,
    count(DISTINCT metadata_filename) AS file_count,
    max(ingested_at) AS last_ingested_at,
    count(*) - (SELECT count(*) FROM events) AS non_event_rows,
    (SELECT count(*) FROM events WHERE event_id IS NULL) AS null_id_events,
    (SELECT count(*) FROM events WHERE event_ts IS NULL) AS null_time_events,
    (SELECT count(*) FROM events WHERE raw_session_id IS NULL) AS null_session_events,
    (SELECT count(*) FROM events WHERE user_id = 'anonymous') AS anonymous_events,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM events GROUP BY raw_session_id))
        AS largest_session_events
FROM raw_clickstream
