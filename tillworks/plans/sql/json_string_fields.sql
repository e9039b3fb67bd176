SELECT message_id, unnest(f) FROM messages
