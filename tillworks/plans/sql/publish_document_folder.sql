SELECT sha256(payload) AS payload_sha256, octet_length(payload)::INT AS payload_length,
    2 * count(*) AS messages, 2 * count(*) AS message_ids, 0::BIGINT AS attribute_count
FROM uploads GROUP BY payload
