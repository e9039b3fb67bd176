SELECT message_id, tender_total, tender_type, transaction_discount_amount, taxtotal, barcode
FROM sales
