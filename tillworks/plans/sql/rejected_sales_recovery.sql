WITH chosen AS (
    SELECT payload, retailstoreid, (json_array_length(receipts) > 1)::INT AS receipt_pos,
        if(json_type(receipts) = 'ARRAY', receipts -> receipt_pos, receipts) -> '$.receipt.request'
            AS request,
        request -> '$.TENDER' AS tenders,
        request -> '$.TRANSACTION_DISCOUNTS.DISCOUNT_LINE' AS discounts
    FROM readable WHERE payload IN (SELECT payloadbytes FROM deadletter_archive)
)
SELECT sha256(payload) AS payload_sha256, receipt_pos, retailstoreid,
    request ->> '$.BARCODE' AS barcode, request ->> '$.TENDER_TOTAL' AS tender_total,
    coalesce(array_to_string(
        (tenders ->> '$[*].TENDER_TYPE') || [tenders ->> '$.TENDER_TYPE'], '+'
    ), '') AS tender_types,
    coalesce(list_sum(list_transform(
        (discounts ->> '$[*].TRANSACTION_DISCOUNT_AMOUNT')
            || [discounts ->> '$.TRANSACTION_DISCOUNT_AMOUNT'],
        lambda text: try_cast(regexp_extract(text, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2))
    )), 0)::DECIMAL(20, 2) AS discount_total
FROM chosen WHERE retailstoreid || barcode || tender_total IS NOT NULL
