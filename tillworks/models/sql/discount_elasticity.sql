WITH lines AS (
    SELECT department, 100 * try_cast(regexp_extract(
        COLUMNS(['unit_list_price', 'regular_sales_unit_price', 'quantity']),
        '^-?\d{1,9}(\.\d\d?)?$'
    ) AS DECIMAL(11, 2))
    FROM live_lines WHERE department IS NOT NULL
),
points AS (
    SELECT department, ln(regular_sales_unit_price / unit_list_price) AS x, ln(quantity / 100) AS y
    FROM lines WHERE unit_list_price > 0 AND regular_sales_unit_price > 0 AND quantity > 0
)
SELECT department, count(*) AS observations,
    CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS elasticity,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY department
