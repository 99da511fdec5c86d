WITH RECURSIVE views AS MATERIALIZED (
    SELECT
        split_part(page_url, '?', 1) AS target,
        lag(target) OVER (PARTITION BY enhanced_session_id ORDER BY event_no) AS source
    FROM session_events
    WHERE page_url IS NOT NULL
),
moves AS MATERIALIZED (FROM views WHERE source <> target),
nodes AS MATERIALIZED (
    SELECT
        page,
        (SELECT count(*) FROM moves WHERE target = page) AS moves_in,
        (SELECT count(*) FROM moves WHERE source = page) AS moves_out,
        count(*) OVER () AS n
    FROM (SELECT DISTINCT target AS page FROM views)
),
ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT
        iteration + 1, page, moves_in, moves_out, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(score / moves_out) AS received
        FROM ranks
        JOIN moves ON source = page
        GROUP BY target
    ) ON target = page
    WHERE iteration < 20
)
SELECT page, score, moves_in, moves_out FROM ranks WHERE iteration = 20
