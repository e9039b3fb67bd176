SELECT message_id, publish_time, attributes_text, octet_length(payload)::INT AS payload_length,
    sha256(payload) AS payload_sha256
FROM all_deliveries WHERE feed = 'kiosk'
