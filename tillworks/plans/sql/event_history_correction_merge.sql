WITH winners AS (
    SELECT f, (FROM replay_clock) AS processedtime, line_items FROM uploads
    WHERE reject_reason IS NULL AND barcode <> ''
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY modified_time DESC, file_name DESC) = 1
)
SELECT unnest(f), processedtime, len(line_items)::INT AS line_count,
    coalesce(array_to_string(list_transform(line_items, lambda l: l.quantity), '|'), '')
        AS line_quantities
FROM (
    SELECT * FROM winners
    UNION ALL
    SELECT f, processedtime, line_items FROM archived_events
    WHERE barcode NOT IN (SELECT f.barcode FROM winners)
)
