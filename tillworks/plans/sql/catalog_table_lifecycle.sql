WITH appended AS (
    SELECT f, line_items, processedtime FROM archived_events
    UNION ALL SELECT f, line_items, processedtime FROM sales
),
compacted AS (SELECT f, line_items, min(processedtime) AS processedtime FROM appended GROUP BY ALL),
winners AS (
    SELECT f, line_items, (FROM replay_clock) AS processedtime FROM uploads
    WHERE reject_reason IS NULL AND barcode <> ''
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY modified_time DESC, file_name DESC) = 1
),
corrected AS (
    FROM winners UNION ALL FROM compacted WHERE f.barcode NOT IN (SELECT f.barcode FROM winners)
),
stored_rows AS (
    SELECT stages, 'event' AS table_name, processedtime AS loaded, len(line_items) AS lines,
        try_cast(regexp_extract(f.tender_total, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2)) AS paid
    FROM (
        SELECT [1] AS stages, * FROM appended
        UNION ALL SELECT [2], * FROM compacted
        UNION ALL SELECT [3, 4, 5], * FROM corrected
    )
    UNION ALL SELECT range(1, 6), 'tier', timezone('UTC', loyalty_event_time), 0, 0 FROM tier_archive
    UNION ALL SELECT range(1, 6), 'tier', processedtime, 0, 0 FROM sales
    UNION ALL SELECT range(1, 6), 'dead', NULL, 0, 0 FROM deadletter_archive
    UNION ALL SELECT range(1, 6), 'dead', NULL, 0, 0 FROM loaded_dead_letters
    UNION ALL
    SELECT [3, 4, 5], 'dead', NULL, 0, 0 FROM uploads WHERE reject_reason IS NOT NULL OR barcode = ''
)
SELECT ['append', 'compact', 'correct', 'tidy', 'repeat'][step] AS stage, table_name,
    coalesce(loaded::DATE::VARCHAR, '') AS load_day, count(*) AS row_count,
    sum(lines)::BIGINT AS line_count, coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, unnest(stages) AS step FROM stored_rows)
GROUP BY ALL
