SELECT barcode, retailstoreid, processedtime, len(line_items)::INT AS line_count,
    CASE WHEN list_count(line_amounts) = line_count THEN
        coalesce(list_sum(line_amounts), 0)
    END::DECIMAL(20, 2) AS line_amount,
    (paid - tax - line_amount)::DECIMAL(20, 2) AS amount_gap, item_count - line_count AS count_gap
FROM archived_events WHERE amount_gap IS DISTINCT FROM 0 OR count_gap IS DISTINCT FROM 0
