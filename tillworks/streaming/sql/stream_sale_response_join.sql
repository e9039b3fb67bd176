SELECT dedup_key, s.member_key, barcode, update_id,
    epoch_us(response_time) - epoch_us(end_time) AS delay_us, loyalty_member_current_tier
FROM sales s
LEFT JOIN (SELECT * FROM updates WHERE response IS NOT NULL) u ON u.member_key = s.member_key
    AND response_time >= end_time AND response_time <= end_time + INTERVAL 600 SECONDS
WHERE s.member_key IS NOT NULL AND end_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY response_time, update_id) = 1
