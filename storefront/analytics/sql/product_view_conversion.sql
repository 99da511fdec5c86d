WITH views AS (
    SELECT
        try_cast(regexp_extract(split_part(page_url, '?', 1), '^/product/(\d{1,18})$', 1) AS BIGINT)
            AS product_id,
        user_id, event_ts
    FROM batch_events
),
outcomes AS (
    SELECT
        *,
        EXISTS (
            FROM kept_items
            WHERE product_id = views.product_id
                AND user_id = views.user_id
                AND created_at_ts >= event_ts
        ) AS bought
    FROM views
    WHERE product_id IS NOT NULL
)
SELECT
    product_id, count(*) AS views, count(DISTINCT user_id) AS viewers,
    count(DISTINCT user_id) FILTER (bought) AS buyers,
    buyers / nullif(viewers, 0) AS conversion_rate
FROM outcomes
GROUP BY product_id
