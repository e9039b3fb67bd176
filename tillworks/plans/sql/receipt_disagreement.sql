WITH fields(field_name, path) AS (VALUES
    ('tender_total', 'TENDER_TOTAL'),
    ('tender_type', 'TENDER.TENDER_TYPE'),
    (
        'transaction_discount_amount',
        'TRANSACTION_DISCOUNTS.DISCOUNT_LINE.TRANSACTION_DISCOUNT_AMOUNT'
    ),
    ('taxtotal', 'TAXTOTAL'),
    ('barcode', 'BARCODE')
)
SELECT message_id, field_name, receipts ->> ('$[0].receipt.request.' || path) AS first_value,
    r ->> ('$.' || path) AS second_value
FROM sales, fields WHERE first_value IS DISTINCT FROM second_value
