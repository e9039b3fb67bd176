WITH erased AS (
    SELECT member_key FROM updates
    QUALIFY response IS NULL
        AND row_number() OVER (PARTITION BY member_key ORDER BY response_time DESC, update_id DESC) = 1
),
parties AS (
    SELECT party_id
    FROM (SELECT member_key, response FROM loyalty_updates UNION FROM loyalty_responses)
    JOIN filled USING (response)
    WHERE member_key IN (FROM erased) AND party_id <> ''
),
letters AS MATERIALIZED (SELECT *, row_number() OVER () AS letter FROM deadletter_archive)
SELECT table_name, row_key, count(*) AS row_count
FROM (
    SELECT 'response' AS table_name, member_key AS row_key FROM loyalty_responses
    WHERE member_key NOT IN (FROM erased)
    UNION ALL
    SELECT 'update', member_key FROM loyalty_updates
    WHERE response IS NULL OR member_key NOT IN (FROM erased)
    UNION ALL SELECT 'tier', party_id FROM tier_archive WHERE party_id NOT IN (FROM parties)
    UNION ALL
    SELECT 'dead', sha256(payloadbytes) FROM letters WHERE letter NOT IN (
        SELECT letter FROM (SELECT letter, unnest(attributes) AS pair FROM letters)
        WHERE pair.key = 'member' AND pair.value IN (FROM erased)
    )
)
GROUP BY ALL
