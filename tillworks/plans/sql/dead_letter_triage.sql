SELECT reject_reason, coalesce(
        list_filter(attributes, lambda a: a.key = 'firmware' AND a.value IS NOT NULL)[-1].value, ''
    ) AS firmware,
    count(*) AS letters, count(DISTINCT payloadbytes) AS payloads,
    count(*) FILTER (
        regexp_matches(payloadstring, '"PrimaryAccountNumber"[ \t\r\n]*:[ \t\r\n]*"\d')
    ) AS letters_with_cards
FROM deadletter_archive JOIN readable ON payload = payloadbytes GROUP BY ALL
