SELECT retailstoreid, count(*) FILTER (copy_no = 2) AS repeated_sales, count(*) AS extra_rows,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS overstated_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY f, line_items) AS copy_no FROM priced_sales)
WHERE copy_no > 1 GROUP BY ALL
