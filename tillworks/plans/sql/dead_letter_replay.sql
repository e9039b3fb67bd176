WITH reread AS (
    SELECT payload, items, elements, line_items, receipts -> '$[0].receipt.request' AS request,
        struct_update(
            f,
            tender_total := request ->> '$.TENDER_TOTAL',
            tender_type := request ->> '$.TENDER.TENDER_TYPE',
            transaction_discount_amount :=
                request ->> '$.TRANSACTION_DISCOUNTS.DISCOUNT_LINE.TRANSACTION_DISCOUNT_AMOUNT',
            taxtotal := request ->> '$.TAXTOTAL',
            barcode := request ->> '$.BARCODE'
        ) AS g
    FROM deadletter_archive JOIN readable ON payload = payloadbytes
),
revalidated AS (
    SELECT *, coalesce((
        g.retailstoreid || g.workstationid || g.businessdaydate || g.operatorname || g.itemcount
        || g.tender_total || g.tender_type || g.transaction_discount_amount || g.taxtotal
        || g.barcode
    ) IS NOT NULL AND json_type(items) = 'ARRAY' AND len(elements) = len(
        list_filter(elements, lambda e: json_type(e.element) = 'OBJECT')
    ), false) AS recovered
    FROM reread
)
SELECT sha256(payload) AS payload_sha256, recovered, unnest(CASE WHEN recovered THEN g END),
    CASE WHEN recovered THEN len(line_items)::INT END AS line_count
FROM revalidated
