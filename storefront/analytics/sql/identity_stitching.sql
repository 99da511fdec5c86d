WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT session_id, trunc(user_id)::BIGINT AS account
    FROM raw_events
    WHERE regexp_matches(session_id, '[^\s\pZ]')
),
reachable (account, other) AS (
    SELECT account, account FROM links WHERE account IS NOT NULL
    UNION
    SELECT reachable.account, sharer.account
    FROM reachable
    JOIN links ON links.account = other
    JOIN links AS sharer ON sharer.session_id = links.session_id AND sharer.account IS NOT NULL
),
households AS (
    SELECT account, min(other) AS household, count(*) AS accounts FROM reachable GROUP BY ALL
)
SELECT
    session_id,
    min(household) AS household_id,
    coalesce(min(accounts), 0) AS household_users,
    if(household_id IS NULL, 1, count(*) OVER (PARTITION BY household_id)) AS household_sessions
FROM links
LEFT JOIN households USING (account)
GROUP BY session_id
