SELECT message_id, len(kept)::INT AS lines_kept, (len(elements) - len(kept))::INT AS lines_skipped
FROM sales
