WITH numbered AS (
    SELECT *, (count(*) FILTER (tier IS DISTINCT FROM from_tier)
        OVER (PARTITION BY party_id ORDER BY event_no))::INT AS period_no
    FROM tier_events
)
SELECT party_id, period_no, tier, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY party_id ORDER BY period_no) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS events
FROM numbered GROUP BY party_id, period_no, tier
