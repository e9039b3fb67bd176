SELECT topic, partition_no, lag(record_offset) OVER log + 1 AS first_missing,
    record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
    timezone('UTC', lag(record_time) OVER log) AS time_before,
    timezone('UTC', record_time) AS time_after
FROM broker_records
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing_count > 0
