WITH letters AS (
    SELECT *, '("PrimaryAccountNumber"[ \t\r\n]*:[ \t\r\n]*")' AS card_key FROM deadletter_archive
)
SELECT sha256(payloadbytes) AS payload_sha256,
    list_reduce(
        range(12, 0, -1)::VARCHAR[],
        lambda text, digits: regexp_replace(
            text, card_key || '\d{' || digits || '}', '\1' || repeat('*', digits::INT), 'g'
        ),
        payloadstring
    ) AS masked_text,
    len(regexp_extract_all(payloadstring, card_key || '\d'))::INT AS cards_masked
FROM letters
