WITH calendar AS (
    SELECT retailstoreid,
        unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
            AS business_date
    FROM archived_events GROUP BY retailstoreid
),
daily AS (
    SELECT retailstoreid, business_date, coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN archived_events USING (retailstoreid, business_date) GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (days ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
    (sum(revenue) OVER (
        PARTITION BY retailstoreid, date_trunc('month', business_date) ORDER BY business_date
    ))::DECIMAL(20, 2) AS revenue_mtd,
    lag(revenue, 7) OVER days AS revenue_week_before
FROM daily WINDOW days AS (PARTITION BY retailstoreid ORDER BY business_date)
