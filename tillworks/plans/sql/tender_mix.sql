SELECT retailstoreid, month_start, tender, count(*) AS transactions,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY retailstoreid, month_start) AS transaction_share
FROM (
    SELECT *, date_trunc('month', business_date)::DATE AS month_start,
        coalesce(nullif(lower(trim(tender_type, ' ')), ''), 'unknown') AS tender
    FROM archived_events WHERE business_date IS NOT NULL
)
GROUP BY retailstoreid, month_start, tender
