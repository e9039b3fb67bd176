SELECT table_name, row_key, count(*) AS row_count FROM loaded_row_keys GROUP BY ALL
