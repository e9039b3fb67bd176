SELECT message_id, encode(text) = payload AS is_utf8, length(text)::INT AS text_chars,
    sha256(text) AS text_sha256
FROM messages
