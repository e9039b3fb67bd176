SELECT message_id, barcode, tender_total, member_key, '34' AS party_id, '7373' AS loyalty_acct_id,
    'Female' AS gender, 'Active' AS loyalty_member_status,
    'Platinum' AS loyalty_member_current_tier, 'Gold' AS loyalty_member_previous_tier,
    'Order_Placed' AS loyalty_event_type, processedtime AS loyalty_event_time
FROM sales
