WITH records AS (SELECT * FROM all_deliveries WHERE feed = 'kiosk' AND attributes['id'] <> '')
SELECT s.attributes['id'] AS publisher_id, count(*) AS records,
    count(DISTINCT r.payload) AS payloads, s.message_id AS survivor_message_id,
    s.reject_reason IS NULL AS survivor_valid,
    count(DISTINCT r.barcode) FILTER (
        r.reject_reason IS NULL AND (s.reject_reason IS NOT NULL OR r.barcode <> s.barcode)
    ) AS lost_sales
FROM records r JOIN records s ON s.dedup_key = r.dedup_key AND s.survives
GROUP BY ALL HAVING payloads > 1
