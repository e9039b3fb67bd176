SELECT party_id, loyalty_acct_id, loyalty_member_status, loyalty_member_current_tier,
    min(event_time) OVER party AS first_event_time, event_time AS last_event_time,
    event_no AS events
FROM tier_events WINDOW party AS (PARTITION BY party_id) QUALIFY event_no = count(*) OVER party
