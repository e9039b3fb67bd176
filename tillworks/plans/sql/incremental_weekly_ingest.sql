SELECT date_trunc('week', publish_time)::DATE AS week_start, count(*) AS deliveries,
    count(*) FILTER (NOT survives) AS duplicates,
    count(*) FILTER (survives AND reject_reason IS NULL) AS event_rows,
    event_rows AS tier_rows,
    count(*) FILTER (survives AND reject_reason IS NOT NULL) AS dead_letters,
    sum(if(survives AND reject_reason IS NULL, len(line_items), 0))::BIGINT AS sale_lines
FROM deliveries GROUP BY week_start
