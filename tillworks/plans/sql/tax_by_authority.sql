WITH entries AS (
    SELECT message_id,
        try_cast(regexp_extract(businessdaydate, '^\d{4}-\d\d-\d\d$') AS DATE) AS business_date,
        unnest(json_extract(element, '$.Sale.Tax[*]') || [element -> '$.Sale.Tax']) AS tax
    FROM live_lines
),
typed AS (
    SELECT message_id, business_date, tax ->> '$.TaxAuthority' AS tax_authority, list_transform(
        tax ->> ['$.Percent', '$.TaxableAmount', '$.Amount'],
        lambda text: try_cast(regexp_extract(text, '^-?\d{1,9}(\.\d\d?)?$') AS DECIMAL(11, 2))
    ) AS numbers
    FROM entries
)
SELECT date_trunc('week', business_date)::DATE AS week_start, tax_authority,
    numbers[1] AS tax_percent, count(*) AS entries, count(DISTINCT message_id) AS transactions,
    sum(numbers[2])::DECIMAL(20, 2) AS taxable_amount, sum(numbers[3])::DECIMAL(20, 2) AS tax_amount
FROM typed
WHERE business_date IS NOT NULL AND tax_authority IS NOT NULL AND list_count(numbers) = 3
GROUP BY ALL
