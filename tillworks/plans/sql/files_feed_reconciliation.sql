WITH loaded AS (
    SELECT f, line_items FROM archived_events UNION ALL SELECT f, line_items FROM sales
),
compared AS (
    SELECT file_name, CASE WHEN reject_reason IS NULL THEN u.barcode END AS barcode,
        count(l.line_items) AS loaded_rows,
        count(*) FILTER (l.f = u.f AND l.line_items = u.line_items) AS equal_rows
    FROM uploads u
    LEFT JOIN loaded l ON l.f.barcode = nullif(if(reject_reason IS NULL, u.barcode, ''), '')
    GROUP BY ALL
)
SELECT file_name, barcode,
    CASE
        WHEN barcode IS NULL THEN 'rejected'
        WHEN barcode = '' THEN 'no_barcode'
        WHEN loaded_rows = 0 THEN 'missing'
        WHEN equal_rows = 0 THEN 'different'
        ELSE 'same'
    END AS status,
    loaded_rows, equal_rows
FROM compared
