-- The parsed and deduplicated inputs that every query's DuckDB statement builds on.
WITH all_payloads AS (
    SELECT payload FROM pos_messages
    UNION SELECT coalesce(record_value, ''::BLOB) FROM broker_records
    UNION SELECT file_bytes FROM order_files
    UNION SELECT payloadbytes FROM deadletter_archive
),
-- Invalid UTF-8 is cut into characters and longest broken prefixes; each of those becomes U+FFFD.
decoded AS (
    SELECT payload, coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(?:[0-7].)+|(?:C[2-9A-F]|D.)(?:[89AB].)?'
            || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS text
    FROM all_payloads
),
outlined AS MATERIALIZED (
    SELECT payload, text, try_cast(text AS JSON) AS doc, doc -> '$.Transaction' AS t,
        t -> '$."stmt:TransactionExtension"."stmt:Receipt"' AS receipts,
        receipts -> '$[1].receipt.request' AS r,
        t -> '$.RetailTransaction.LineItem' AS items
    FROM decoded
),
extracted AS MATERIALIZED (
    SELECT *,
        {
            retailstoreid: t ->> '$.RetailStoreID',
            workstationid: t ->> '$.WorkstationID',
            businessdaydate: t ->> '$.BusinessDayDate',
            operatorname: t ->> '$.OperatorID."-OperatorName"',
            itemcount: t ->> '$.RetailTransaction.ItemCount',
            tender_total: r ->> '$.TENDER_TOTAL',
            tender_type: r ->> '$.TENDER.TENDER_TYPE',
            transaction_discount_amount:
                r ->> '$.TRANSACTION_DISCOUNTS.DISCOUNT_LINE.TRANSACTION_DISCOUNT_AMOUNT',
            taxtotal: r ->> '$.TAXTOTAL',
            barcode: r ->> '$.BARCODE'
        } AS f,
        list_transform(json_extract(items, '$[*]'), lambda e: {
            line: {
                sequence_number: e ->> '$.SequenceNumber',
                item_type: e ->> '$.Sale."-ItemType"',
                unit_list_price: e ->> '$.Sale.UnitListPrice',
                regular_sales_unit_price: e ->> '$.Sale.ActualSalesUnitPrice',
                extended_discount_amount: e ->> '$.Sale.ExtendedDiscountAmount',
                quantity: e ->> '$.Sale.Quantity'
            },
            voided: coalesce((e ->> '$."-VoidFlag"') = 'true', false),
            ids: json_extract(e, '$.Sale.ItemID[*]') || [e -> '$.Sale.ItemID'],
            element: e
        }) AS elements
    FROM outlined
),
validated AS MATERIALIZED (
    SELECT *,
        list_filter(elements, lambda e: (
            e.line.sequence_number || e.line.item_type || e.line.unit_list_price
            || e.line.regular_sales_unit_price || e.line.extended_discount_amount || e.line.quantity
        ) IS NOT NULL) AS kept,
        CASE
            WHEN doc IS NULL THEN 'malformed_json'
            WHEN json_type(t) IS DISTINCT FROM 'OBJECT' THEN 'missing_transaction'
            WHEN json_type(r) IS DISTINCT FROM 'OBJECT' THEN 'missing_receipt'
            WHEN (
                f.retailstoreid || f.workstationid || f.businessdaydate || f.operatorname
                || f.itemcount || f.tender_total || f.tender_type
                || f.transaction_discount_amount || f.taxtotal || f.barcode
            ) IS NULL THEN 'missing_field'
            WHEN json_type(items) IS DISTINCT FROM 'ARRAY'
                OR len(list_filter(elements, lambda e: json_type(e.element) = 'OBJECT'))
                    < len(elements) THEN 'bad_line_items'
        END AS reject_reason,
        coalesce((t ->> '$."-CancelFlag"') = 'true', false) AS cancelled,
        try_strptime(
            regexp_extract(t ->> '$.EndDateTime', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
            '%Y-%m-%dT%H:%M:%SZ'
        ) AS end_time
    FROM extracted
),
readable AS (
    SELECT *, unnest(f), list_transform(kept, lambda e: e.line) AS line_items FROM validated
),
replay_clock AS (SELECT TIMESTAMP '2024-06-01 12:00:00.123' AS now),
kiosk_messages AS (
    SELECT concat_ws('/', topic, partition_no, record_offset) AS message_id,
        record_time AS publish_time, record_key AS ordering_key,
        map_from_entries(list_transform(
            list_filter(coalesce(headers, []), lambda h, i:
                h.key IS NOT NULL AND h.value IS NOT NULL
                AND len(list_filter(headers[i + 1:], lambda later: later.key = h.key)) = 0),
            lambda h: (h.key, coalesce(try(decode(h.value)), array_to_string(list_transform(
                regexp_extract_all(hex(h.value),
                    '(?:[0-7].)+|(?:C[2-9A-F]|D.)(?:[89AB].)?'
                    || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                    || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
                lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')))
        )) AS attributes,
        coalesce(record_value, ''::BLOB) AS payload
    FROM (SELECT DISTINCT * FROM broker_records)
),
all_deliveries AS (
    SELECT * REPLACE (timezone('UTC', publish_time) AS publish_time),
        coalesce('id:' || nullif(attributes['id'], ''), 'msg:' || message_id) AS dedup_key,
        nullif(attributes['member'], '') AS member_key,
        coalesce(array_to_string(list_transform(
            list_sort(map_entries(attributes)), lambda a: concat(a.key, '=', a.value)
        ), ';'), '') AS attributes_text,
        row_number() OVER (PARTITION BY feed, dedup_key ORDER BY publish_time, message_id) = 1
            AS survives,
        row_number() OVER (PARTITION BY feed, message_id) = 1 AS first_copy
    FROM (
        SELECT 'till' AS feed, * FROM pos_messages
        UNION ALL BY NAME SELECT 'kiosk' AS feed, * FROM kiosk_messages
    ) JOIN readable USING (payload)
),
deliveries AS (SELECT * FROM all_deliveries WHERE feed = 'till'),
messages AS (SELECT * FROM deliveries WHERE first_copy),
survivors AS (SELECT *, (FROM replay_clock) AS processedtime FROM deliveries WHERE survives),
sales AS (SELECT * FROM survivors WHERE reject_reason IS NULL),
sale_elements AS (
    SELECT * EXCLUDE (e), e.line, e.voided, e.element, list_contains(line_items, e.line) AS is_kept,
        list_filter(e.ids, lambda id: (id ->> '$."-Type"') = 'SKU')[1] ->> '$."#text"' AS sku,
        list_filter(e.ids, lambda id: (id ->> '$."-Type"') = 'POSDepartment')[1] ->> '$."#text"'
            AS department
    FROM (
        SELECT message_id, member_key, publish_time, retailstoreid, businessdaydate, cancelled,
            line_items, unnest(elements) AS e, generate_subscripts(elements, 1) - 1 AS item_pos
        FROM sales
    )
),
live_lines AS (
    SELECT *, unnest(line) FROM sale_elements WHERE is_kept AND NOT voided AND NOT cancelled
),
basket_items AS (SELECT DISTINCT message_id, sku FROM live_lines WHERE sku IS NOT NULL),
uploads AS (
    SELECT * FROM order_files JOIN readable ON payload = file_bytes
    WHERE file_name LIKE '%.json' AND file_name NOT LIKE '.%' AND octet_length(file_bytes) > 0
),
archived_events AS (
    SELECT * REPLACE (timezone('UTC', processedtime) AS processedtime),
        struct_pack(
            retailstoreid, workstationid, businessdaydate, operatorname, itemcount,
            tender_total, tender_type, transaction_discount_amount, taxtotal, barcode
        ) AS f,
        try_cast(regexp_extract(businessdaydate, '^\d{4}-\d\d-\d\d$') AS DATE) AS business_date,
        try_cast(regexp_extract(tender_total, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2)) AS paid,
        try_cast(regexp_extract(taxtotal, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2)) AS tax,
        try_cast(
            regexp_extract(transaction_discount_amount, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2)
        ) AS discount,
        try_cast(regexp_extract(itemcount, '^\d{1,9}$') AS INT) AS item_count,
        list_transform(line_items, lambda l: try_cast(
            regexp_extract(l.extended_discount_amount, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2)
        )) AS line_amounts
    FROM event_archive
),
priced_sales AS (
    SELECT *,
        try_cast(regexp_extract(businessdaydate, '^\d{4}-\d\d-\d\d$') AS DATE) AS business_date,
        try_cast(regexp_extract(tender_total, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2)) AS paid,
        try_cast(regexp_extract(taxtotal, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2)) AS tax,
        try_cast(
            regexp_extract(transaction_discount_amount, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2)
        ) AS discount
    FROM sales
),
response_values AS (
    SELECT response, list_transform(
        [
            'party_id', 'loyalty_acct_id', 'gender', 'loyalty_member_status',
            'loyalty_member_current_tier', 'loyalty_member_previous_tier', 'loyalty_event_type'
        ],
        lambda name: try_cast(response AS JSON) ->> ('$.Loyalty.' || name)
    ) AS found
    FROM (
        SELECT response FROM loyalty_responses
        UNION SELECT response FROM loyalty_updates
        UNION SELECT NULL
    )
),
filled AS (
    SELECT response, fields_filled, v[1] AS party_id, v[2] AS loyalty_acct_id, v[3] AS gender,
        v[4] AS loyalty_member_status, v[5] AS loyalty_member_current_tier,
        v[6] AS loyalty_member_previous_tier, v[7] AS loyalty_event_type
    FROM (
        SELECT response, coalesce(list_position(found, NULL) - 1, 7)::INT AS fields_filled,
            list_resize(found[:fields_filled], 7, '') AS v
        FROM response_values
    )
),
enriched_sales AS (
    SELECT s.*, l.member_key IS NOT NULL AS matched, filled.*,
        CASE WHEN fields_filled = 7 THEN processedtime END AS loyalty_event_time
    FROM priced_sales s
    LEFT JOIN loyalty_responses l ON l.member_key = s.member_key
    JOIN filled ON filled.response IS NOT DISTINCT FROM l.response
),
called_sales AS (
    SELECT s.*, coalesce(md5(s.member_key) LIKE '0%', false) AS call_failed, filled.*,
        CASE WHEN fields_filled = 7 THEN processedtime END AS loyalty_event_time
    FROM sales s
    LEFT JOIN loyalty_responses l ON l.member_key = s.member_key AND md5(l.member_key) NOT LIKE '0%'
    JOIN filled ON filled.response IS NOT DISTINCT FROM l.response
),
updates AS (
    SELECT DISTINCT update_id, member_key, timezone('UTC', response_time) AS response_time, filled.*
    FROM loyalty_updates u JOIN filled ON filled.response IS NOT DISTINCT FROM u.response
),
tier_events AS (
    SELECT *, timezone('UTC', loyalty_event_time) AS event_time,
        loyalty_member_current_tier AS tier, row_number() OVER history AS event_no,
        lag(loyalty_member_current_tier) OVER history AS from_tier
    FROM (
        SELECT DISTINCT * FROM tier_archive WHERE party_id <> '' AND loyalty_event_time IS NOT NULL
    )
    WINDOW history AS (
        PARTITION BY party_id
        ORDER BY loyalty_event_time, loyalty_acct_id, loyalty_member_status,
            loyalty_member_current_tier, loyalty_member_previous_tier, loyalty_event_type
    )
),
loaded_event_lines AS (
    SELECT unnest(f), processedtime, (place - 1)::INT AS line_pos, unnest(line_items[place])
    FROM (
        SELECT f, processedtime, line_items,
            unnest(if(len(line_items) = 0, [NULL], range(1, len(line_items) + 1))) AS place
        FROM sales
    )
),
loaded_tier_rows AS (
    SELECT '34' AS party_id, '7373' AS loyalty_acct_id, 'Active' AS loyalty_member_status,
        'Platinum' AS loyalty_member_current_tier, 'Gold' AS loyalty_member_previous_tier,
        'Order_Placed' AS loyalty_event_type, processedtime AS loyalty_event_time
    FROM sales
),
loaded_dead_letters AS (
    SELECT coalesce(cardinality(attributes), 0)::INT AS attribute_count, attributes_text,
        text AS payloadstring, octet_length(payload)::INT AS payload_length,
        sha256(payload) AS payload_sha256
    FROM survivors WHERE reject_reason IS NOT NULL
),
loaded_row_keys AS (
    SELECT feed, unnest(CASE WHEN reject_reason IS NULL THEN [
        {kind: 'event', table_name: feed || '_loyalty_event_history', row_key: barcode},
        {
            kind: 'tier', table_name: feed || '_loyalty_tier_history',
            row_key: '34|7373|Active|Platinum|Gold|Order_Placed'
        }
    ] ELSE [{kind: 'dead', table_name: 'deadletter_table', row_key: sha256(payload)}] END,
    recursive := true)
    FROM all_deliveries WHERE survives
)
