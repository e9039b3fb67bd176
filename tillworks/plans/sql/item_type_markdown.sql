WITH lines AS (
    SELECT business_date, coalesce(item_type, '') AS item_type, try_cast(regexp_extract(
        COLUMNS(['unit_list_price', 'regular_sales_unit_price', 'quantity']),
        '^-?\d{1,9}(\.\d\d?)?$'
    ) AS DECIMAL(19, 2))
    FROM (SELECT business_date, unnest(line_items, recursive := true) FROM archived_events)
)
SELECT date_trunc('month', business_date)::DATE AS month_start, item_type, count(*) AS line_count,
    count(*) FILTER (regular_sales_unit_price < unit_list_price) AS marked_down,
    sum(quantity)::DECIMAL(20, 2) AS units,
    sum(unit_list_price * quantity)::DECIMAL(32, 4) AS list_value,
    sum(regular_sales_unit_price * quantity)::DECIMAL(32, 4) AS paid_value,
    (list_value - paid_value) / nullif(list_value, 0) AS markdown_rate
FROM lines WHERE COLUMNS(*) IS NOT NULL GROUP BY month_start, item_type
