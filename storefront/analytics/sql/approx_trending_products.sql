WITH counted AS (
    SELECT
        date_trunc('month', event_ts)::DATE AS view_month, split_part(page_url, '?', 1) AS page,
        count(*) AS views
    FROM batch_events
    WHERE event_ts IS NOT NULL AND page_url LIKE '/product/%'
    GROUP BY ALL
)
SELECT
    view_month,
    (row_number() OVER (PARTITION BY view_month ORDER BY views DESC, page))::INT AS page_rank,
    page, views AS estimated_views,
    (sum(views) OVER (PARTITION BY view_month))::BIGINT AS month_views
FROM counted
QUALIFY page_rank <= 20
