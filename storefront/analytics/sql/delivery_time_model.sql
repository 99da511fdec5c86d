WITH deliveries AS (
    SELECT
        dc_name, distance_km AS km,
        date_diff('microsecond', created_at_ts, delivered_at) / 3600e6 AS h
    FROM shipments
    WHERE distance_km IS NOT NULL AND delivered_at >= created_at_ts
),
fitted AS (
    SELECT
        *,
        min(km) OVER center < max(km) OVER center AS varies,
        if(varies, regr_intercept(h, km) OVER center, NULL) AS intercept,
        if(varies, regr_slope(h, km) OVER center, NULL) AS slope
    FROM deliveries
    WINDOW center AS (PARTITION BY dc_name)
)
SELECT
    dc_name, count(*) AS item_count, min(intercept) AS base_hours, min(slope) AS hours_per_km,
    round(sqrt(avg((h - intercept - slope * km) ** 2)), 3) AS rmse_hours
FROM fitted
GROUP BY dc_name
