SELECT coalesce(ordering_key, '') AS store_key,
    time_bucket(INTERVAL 10 MINUTES, publish_time) - to_minutes(earlier) AS window_start,
    count(*) AS messages, count(reject_reason) AS rejected,
    count(reject_reason) / count(*) AS reject_rate
FROM messages, unnest([0, 10, 20]) AS starts(earlier)
GROUP BY ALL HAVING rejected >= 2 AND reject_rate >= 0.25
