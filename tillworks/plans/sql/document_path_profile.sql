WITH RECURSIVE nodes AS (
    SELECT message_id, publish_time, '$' AS json_path, doc AS node FROM messages
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT message_id, publish_time,
        json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
)
SELECT json_path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node))
    END AS json_type,
    count(DISTINCT message_id) AS documents, count(*) AS occurrences,
    min(publish_time) AS first_seen
FROM nodes GROUP BY ALL
