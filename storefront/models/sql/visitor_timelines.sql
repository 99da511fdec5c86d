WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY raw_session_id
            ORDER BY
                event_ts NULLS LAST, event_id NULLS LAST,
                metadata_filename, metadata_file_row_number
        ) AS event_no
    FROM click_events
),
neighbours AS (
    SELECT
        this.*,
        earlier.event_ts AS prev_event_ts,
        if(
            earlier.event_ts IS NULL
            OR date_trunc('second', this.event_ts)
                > date_trunc('second', earlier.event_ts) + INTERVAL 30 MINUTE,
            1, 0
        ) AS is_new_session_flag
    FROM numbered AS this
    LEFT JOIN numbered AS earlier
        ON earlier.raw_session_id IS NOT DISTINCT FROM this.raw_session_id
        AND earlier.event_no = this.event_no - 1
)
SELECT
    *,
    count_if(is_new_session_flag = 1) OVER (PARTITION BY raw_session_id ORDER BY event_no)
        AS session_no,
    raw_session_id || '-' || session_no AS enhanced_session_id
FROM neighbours
