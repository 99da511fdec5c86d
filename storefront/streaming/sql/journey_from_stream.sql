WITH loaded AS MATERIALIZED (FROM clicks_after_load)
SELECT * FROM (WITH raw_clickstream AS (FROM loaded) FROM fct_clickstream_sessions)
