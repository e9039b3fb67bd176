WITH members AS (
    SELECT member_key, (max(max(business_date)) OVER () - max(business_date))::INT AS recency_days,
        count(*) AS transactions, sum(paid)::DECIMAL(20, 2) AS spend
    FROM priced_sales
    WHERE member_key IS NOT NULL AND business_date IS NOT NULL AND paid IS NOT NULL
    GROUP BY member_key
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM members
