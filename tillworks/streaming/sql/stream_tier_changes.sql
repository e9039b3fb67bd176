SELECT update_id, member_key, response_time AS changed_at,
    lag(loyalty_member_current_tier)
        OVER (PARTITION BY member_key ORDER BY response_time, update_id) AS from_tier,
    loyalty_member_current_tier AS to_tier
FROM updates WHERE loyalty_member_current_tier <> '' QUALIFY from_tier <> to_tier
