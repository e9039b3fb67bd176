SELECT coalesce(ordering_key, '') AS store_key, metric, sum(n)::BIGINT AS total
FROM (
    SELECT ordering_key, coalesce(reject_reason, 'loaded') AS metric, 1 AS n FROM survivors
    UNION ALL SELECT ordering_key, 'lines_kept', len(kept) FROM sales
    UNION ALL SELECT ordering_key, 'lines_skipped', len(elements) - len(kept) FROM sales
    UNION ALL
    SELECT ordering_key, if(call_failed, 'call_failed', 'answer_incomplete'), 1
    FROM called_sales WHERE fields_filled < 7
)
GROUP BY ALL HAVING total > 0
