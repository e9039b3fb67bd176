WITH RECURSIVE total AS (SELECT count(DISTINCT message_id) AS n FROM basket_items),
items AS MATERIALIZED (SELECT * FROM basket_items),
occurrences AS (
    SELECT DISTINCT message_id, []::VARCHAR[] AS skus FROM items
    UNION ALL
    SELECT o.message_id, list_append(o.skus, i.sku)
    FROM occurrences o JOIN items i ON i.message_id = o.message_id
    WHERE len(o.skus) < 4 AND coalesce(i.sku > o.skus[-1], true)
    QUALIFY count(*) OVER (PARTITION BY o.skus, i.sku) >= greatest(5, (FROM total) / 1000)
)
SELECT array_to_string(skus, ',') AS itemset, len(skus)::INT AS set_size, count(*) AS baskets,
    count(*) / (FROM total) AS support
FROM occurrences WHERE len(skus) > 0 GROUP BY skus
