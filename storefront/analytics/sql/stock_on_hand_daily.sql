WITH units AS MATERIALIZED (FROM stock_periods),
calendar AS (
    SELECT unnest(generate_series(min(came), max(greatest(came, went)), INTERVAL 1 DAY))::DATE
        AS stock_date
    FROM units
),
unit_days AS (
    SELECT *, came <= stock_date AND (went IS NULL OR went > stock_date) AS held
    FROM units, calendar
)
SELECT
    dc_id, stock_date,
    count(*) FILTER (came = stock_date) AS received,
    count(*) FILTER (went = stock_date) AS sold,
    count(*) FILTER (held) AS on_hand,
    sum(if(held, cost, 0))::DOUBLE AS stock_value
FROM unit_days
GROUP BY ALL
