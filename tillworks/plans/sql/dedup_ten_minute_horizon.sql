WITH RECURSIVE queue AS MATERIALIZED (
    SELECT message_id, dedup_key, publish_time,
        row_number() OVER (PARTITION BY dedup_key ORDER BY publish_time, message_id) AS place
    FROM messages
),
walk AS (
    SELECT message_id, dedup_key, place, message_id AS kept_message_id, publish_time AS kept_at,
        1 AS pass_number
    FROM queue WHERE place = 1
    UNION ALL
    SELECT message_id, dedup_key, place, if(passes, message_id, kept_message_id),
        if(passes, publish_time, kept_at), pass_number + passes::INT
    FROM (
        SELECT q.*, kept_message_id, kept_at, pass_number,
            q.publish_time > kept_at + INTERVAL 600 SECONDS AS passes
        FROM walk w JOIN queue q ON q.dedup_key = w.dedup_key AND q.place = w.place + 1
    )
)
SELECT message_id, dedup_key, message_id = kept_message_id AS passed, kept_message_id, pass_number
FROM walk
