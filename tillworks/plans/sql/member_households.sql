WITH RECURSIVE cards AS MATERIALIZED (
    SELECT DISTINCT member_key, element ->> '$.Tender.CreditDebit.PrimaryAccountNumber' AS card
    FROM sale_elements WHERE member_key <> 'M000000000' AND card <> ''
),
reachable AS (
    SELECT member_key, member_key AS relative FROM sales WHERE member_key <> 'M000000000'
    UNION
    SELECT r.member_key, b.member_key
    FROM reachable r JOIN cards a ON a.member_key = r.relative JOIN cards b ON b.card = a.card
)
SELECT r.member_key, min(relative) AS household_id, count(DISTINCT relative) AS household_members,
    count(DISTINCT card) AS household_cards
FROM reachable r LEFT JOIN cards c ON c.member_key = r.relative GROUP BY ALL
