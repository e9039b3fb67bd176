WITH latest AS (
    SELECT message_id, u.*
    FROM sales s JOIN updates u ON u.member_key = s.member_key AND response_time <= publish_time
    QUALIFY row_number() OVER (
        PARTITION BY message_id ORDER BY response_time DESC, update_id DESC
    ) = 1
)
SELECT message_id, s.member_key,
    CASE
        WHEN u.response IS NOT NULL THEN 'update'
        WHEN update_id IS NOT NULL THEN 'removed'
        WHEN matched THEN 'snapshot'
        ELSE 'none'
    END AS origin,
    update_id, coalesce(u.party_id, s.party_id) AS party_id,
    coalesce(u.loyalty_member_status, s.loyalty_member_status) AS loyalty_member_status,
    coalesce(u.loyalty_member_current_tier, s.loyalty_member_current_tier)
        AS loyalty_member_current_tier
FROM enriched_sales s LEFT JOIN latest u USING (message_id)
