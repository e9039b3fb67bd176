SELECT unnest(f), processedtime, len(line_items)::INT AS line_count,
    coalesce(array_to_string(
        list_transform(line_items, lambda l: l.regular_sales_unit_price), '|'
    ), '') AS line_prices
FROM (
    SELECT f, processedtime, line_items FROM archived_events
    UNION ALL SELECT f, processedtime, line_items FROM sales
)
