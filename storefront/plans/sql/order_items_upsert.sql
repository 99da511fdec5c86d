WITH offered AS MATERIALIZED (FROM csv_typed_order_items),
changes AS (
    SELECT DISTINCT ON (id) * EXCLUDE (file_path, record_no)
    FROM offered
    WHERE id IS NOT NULL
    ORDER BY file_path DESC, record_no DESC
)
SELECT *, 'untouched' AS merge_action FROM raw_order_items ANTI JOIN changes USING (id)
UNION ALL SELECT *, 'replaced' FROM changes SEMI JOIN raw_order_items USING (id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN raw_order_items USING (id)
