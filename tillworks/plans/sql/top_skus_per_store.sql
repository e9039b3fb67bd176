WITH lines AS (
    SELECT retailstoreid, sku, message_id, try_cast(regexp_extract(
        COLUMNS(['extended_discount_amount', 'quantity']), '^-?\d{1,9}(\.\d\d?)?$'
    ) AS DECIMAL(11, 2))
    FROM live_lines WHERE sku IS NOT NULL
),
articles AS (
    SELECT retailstoreid, sku, sum(extended_discount_amount)::DECIMAL(20, 2) AS revenue,
        coalesce(sum(quantity), 0)::DECIMAL(20, 2) AS units, count(DISTINCT message_id) AS baskets
    FROM lines WHERE extended_discount_amount IS NOT NULL GROUP BY ALL
)
SELECT retailstoreid,
    (row_number() OVER (PARTITION BY retailstoreid ORDER BY revenue DESC, sku))::INT AS sku_rank,
    sku, revenue, units, baskets
FROM articles QUALIFY sku_rank <= 10
