SELECT dedup_key, message_id, publish_time, sha256(payload) AS payload_sha256,
    count(*) OVER (PARTITION BY dedup_key) AS deliveries
FROM deliveries QUALIFY survives
