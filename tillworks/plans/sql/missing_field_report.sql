SELECT coalesce(attributes['firmware'], '') AS firmware, field_name, count(*) AS messages,
    count(DISTINCT ordering_key) AS stores, min(publish_time) AS first_seen,
    max(publish_time) AS last_seen
FROM (
    SELECT *, unnest(json_keys(to_json(f))) AS field_name FROM survivors
    WHERE json_type(r) = 'OBJECT'
)
WHERE (to_json(f) ->> field_name) IS NULL GROUP BY ALL
