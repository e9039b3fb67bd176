SELECT member_key, count(*) AS transactions, coalesce(sum(paid), 0)::DECIMAL(20, 2) AS spend,
    min(end_time) AS first_purchase, max(end_time) AS last_purchase
FROM priced_sales WHERE member_key IS NOT NULL GROUP BY ALL
