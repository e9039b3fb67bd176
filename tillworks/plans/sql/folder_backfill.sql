SELECT unnest(f), (FROM replay_clock) AS processedtime, len(line_items)::INT AS line_count
FROM uploads WHERE reject_reason IS NULL
