SELECT message_id, barcode, tender_total, member_key, matched, party_id, loyalty_acct_id, gender,
    loyalty_member_status, loyalty_member_current_tier, loyalty_member_previous_tier,
    loyalty_event_type, loyalty_event_time
FROM enriched_sales
