SELECT message_id, barcode,
    CASE WHEN json_type(receipts) = 'ARRAY' THEN json_array_length(receipts)::INT END AS receipts,
    receipts ->> '$[1]."-ReceiptTextType"' AS receipt_type
FROM messages
