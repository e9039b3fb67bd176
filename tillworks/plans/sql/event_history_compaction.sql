SELECT unnest(f), min(processedtime) AS processedtime, len(line_items)::INT AS line_count,
    count(*) AS copies, max(processedtime) AS last_processedtime
FROM archived_events GROUP BY f, line_items
