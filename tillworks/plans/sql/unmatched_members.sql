SELECT member_key, count(*) AS transactions, coalesce(sum(paid), 0)::DECIMAL(20, 2) AS spend, (
        SELECT if(count(*) = 1, min(l.member_key), NULL) FROM loyalty_responses l
        WHERE upper(trim(l.member_key, ' ')) = upper(trim(s.member_key, ' '))
    ) AS probable_member
FROM enriched_sales s WHERE member_key IS NOT NULL AND NOT matched GROUP BY member_key
