SELECT retailstoreid, date_trunc('hour', end_time) AS hour_start, count(*) AS transactions,
    sum(len(kept))::BIGINT AS line_count, coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue
FROM priced_sales WHERE end_time IS NOT NULL GROUP BY ALL
