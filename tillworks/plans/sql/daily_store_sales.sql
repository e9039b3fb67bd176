SELECT retailstoreid, business_date, count(*) AS transactions, count(paid) AS priced,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(tax), 0)::DECIMAL(20, 2) AS tax,
    coalesce(sum(discount), 0)::DECIMAL(20, 2) AS discount, avg(paid) AS average_basket,
    count(DISTINCT workstationid) AS tills
FROM (
    SELECT retailstoreid, workstationid, business_date, paid, tax, discount FROM archived_events
    UNION ALL
    SELECT retailstoreid, workstationid, business_date, paid, tax, discount FROM priced_sales
)
WHERE business_date IS NOT NULL GROUP BY ALL
