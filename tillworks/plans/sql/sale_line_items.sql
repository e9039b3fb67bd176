SELECT message_id,
    (row_number() OVER (PARTITION BY message_id ORDER BY item_pos) - 1)::INT AS line_pos,
    unnest(line)
FROM sale_elements WHERE is_kept
