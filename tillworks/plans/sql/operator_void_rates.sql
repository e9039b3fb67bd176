WITH cashiers AS (
    SELECT retailstoreid, t ->> '$.OperatorID."-EmployeeID"' AS employee_id,
        count(*) AS transactions, count(*) FILTER (cancelled) AS cancelled,
        sum(len(kept))::BIGINT AS line_count,
        sum(len(list_filter(kept, lambda e: e.voided)))::BIGINT AS voided
    FROM sales WHERE employee_id IS NOT NULL GROUP BY ALL
)
SELECT *, voided / nullif(line_count, 0) AS void_rate,
    (sum(voided) OVER store - voided) / nullif(sum(line_count) OVER store - line_count, 0)
        AS peer_void_rate
FROM cashiers WINDOW store AS (PARTITION BY retailstoreid)
