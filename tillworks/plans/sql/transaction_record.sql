SELECT message_id, unnest(f), len(line_items)::INT AS line_count, length(text)::INT AS poslog_chars,
    sha256(text) AS poslog_sha256, '' AS total_point_balance
FROM sales
