SELECT message_id, to_json(line_items)::VARCHAR AS line_items_json FROM sales
