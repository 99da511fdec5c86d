WITH landed AS (
    SELECT
        id,
        min([first_name, last_name, email, street_address, postal_code, city, state, country])
            AS tracked
    FROM raw_users
    WHERE id IS NOT NULL
    GROUP BY id
),
exported AS (
    SELECT
        v[1]::BIGINT AS id,
        arg_max([v[2], v[3], v[4], v[8], v[9], v[10], v[7], v[11]], (file_path, record_no))
            AS tracked
    FROM checked_records
    WHERE dataset = 'users' AND verdict = 'accepted' AND v[1] IS NOT NULL
    GROUP BY 1
),
versions AS (
    SELECT *, DATE '2025-01-01' AS valid_from FROM landed
    UNION ALL
    SELECT *, DATE '2025-03-01' FROM (FROM exported EXCEPT FROM landed)
)
SELECT
    id AS user_id, valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
    tracked[1] AS first_name, tracked[2] AS last_name, tracked[3] AS email,
    tracked[4] AS street_address, tracked[5] AS postal_code, tracked[6] AS city,
    tracked[7] AS state, tracked[8] AS country
FROM versions
