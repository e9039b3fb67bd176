SELECT table_name, row_key, count(*) AS row_count
FROM (
    SELECT kind AS table_name, row_key FROM loaded_row_keys WHERE feed = 'till' AND kind <> 'tier'
    UNION ALL
    SELECT 'tier', concat_ws('|', party_id, loyalty_acct_id, loyalty_member_status,
        loyalty_member_current_tier, loyalty_member_previous_tier, loyalty_event_type)
    FROM called_sales
    UNION ALL SELECT 'failed_call', barcode FROM called_sales WHERE call_failed
)
GROUP BY ALL
