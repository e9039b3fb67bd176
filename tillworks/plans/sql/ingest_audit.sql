SELECT publish_time::DATE AS publish_date, outcome, count(*) AS messages,
    sum(octet_length(payload))::BIGINT AS payload_bytes,
    sum(if(outcome = 'valid', len(kept), 0))::BIGINT AS lines_kept,
    sum(if(outcome = 'valid', len(elements) - len(kept), 0))::BIGINT AS lines_skipped
FROM (
    SELECT *, if(survives, coalesce(reject_reason, 'valid'), 'duplicate') AS outcome FROM deliveries
)
GROUP BY ALL
