SELECT file_name, octet_length(payload)::INT AS payload_length, sha256(payload) AS payload_sha256
FROM uploads
