SELECT unnest(f), processedtime, len(line_items)::INT AS line_count FROM sales
