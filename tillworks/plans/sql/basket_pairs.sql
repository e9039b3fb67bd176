WITH counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS alone FROM basket_items)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets, a.alone AS baskets_a,
    b.alone AS baskets_b, count(*) / a.alone AS confidence,
    count(*) * (SELECT count(DISTINCT message_id) FROM basket_items) / (a.alone * b.alone) AS lift
FROM counted a JOIN counted b ON a.message_id = b.message_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.alone, b.alone HAVING count(*) >= 3
