SELECT member_key, response, update_id, response_time FROM updates
QUALIFY row_number() OVER (PARTITION BY member_key ORDER BY response_time DESC, update_id DESC) = 1
    AND response IS NOT NULL
UNION ALL
SELECT member_key, response, NULL, NULL FROM loyalty_responses ANTI JOIN updates USING (member_key)
