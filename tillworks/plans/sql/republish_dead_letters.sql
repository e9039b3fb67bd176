WITH letters AS (
    SELECT payloadbytes,
        list_filter(attributes, lambda a: a.key IS NOT NULL AND a.value IS NOT NULL) AS pairs
    FROM deadletter_archive
),
republished AS (
    SELECT sha256(payloadbytes) AS payload_sha256, coalesce(array_to_string(list_transform(
        list_sort(list_filter(pairs, lambda a, i:
            len(list_filter(pairs[i + 1:], lambda later: later.key = a.key)) = 0)),
        lambda a: a.key || '=' || a.value
    ), ';'), '') AS attributes_text
    FROM letters
)
SELECT attributes_text, payload_sha256, count(*) AS messages, count(*) AS message_ids
FROM republished GROUP BY ALL
