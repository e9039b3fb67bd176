SELECT member_key, party_id, loyalty_acct_id, gender, loyalty_member_status,
    loyalty_member_current_tier, loyalty_member_previous_tier, loyalty_event_type, fields_filled,
    if(fields_filled > 0, l.response, '') AS loyalty_json
FROM loyalty_responses l JOIN filled ON filled.response IS NOT DISTINCT FROM l.response
