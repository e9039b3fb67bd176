SELECT message_id, doc IS NOT NULL AS is_json,
    json_type(t) IS NOT DISTINCT FROM 'OBJECT' AS has_transaction,
    json_type(r) IS NOT DISTINCT FROM 'OBJECT' AS has_receipt,
    CASE WHEN json_type(items) = 'ARRAY' THEN len(elements)::INT END AS line_elements
FROM messages
