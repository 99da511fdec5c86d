SELECT model_name, column_name, row_key AS key_value, count(*) AS n_records
FROM primary_keys
GROUP BY ALL
HAVING count(row_key) > 1
