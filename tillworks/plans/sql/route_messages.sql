SELECT dedup_key, message_id, if(reject_reason IS NULL, 'history', 'dead_letter') AS destination
FROM survivors
