SELECT loyalty_member_current_tier, loyalty_member_status, count(*) AS transactions,
    count(DISTINCT member_key) AS members, coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(discount), 0)::DECIMAL(20, 2) AS discount, avg(paid) AS average_basket
FROM enriched_sales GROUP BY ALL
