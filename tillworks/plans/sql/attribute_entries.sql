SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY key) - 1)::INT AS entry_pos,
    key, value
FROM (SELECT message_id, unnest(map_entries(attributes), recursive := true) FROM messages)
