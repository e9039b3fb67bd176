WITH stores AS (
    SELECT retailstoreid, count(*) AS n, list(lag ORDER BY lag) AS lags,
        count(*) FILTER (lag > 600000000) AS late_sales, count(*) FILTER (lag < 0) AS early_sales
    FROM (SELECT retailstoreid, epoch_us(publish_time) - epoch_us(end_time) AS lag FROM sales)
    WHERE lag IS NOT NULL GROUP BY ALL
)
SELECT retailstoreid, n AS transactions, lags[(n + 1) // 2] AS median_lag_us,
    lags[(95 * n + 99) // 100] AS p95_lag_us, lags[n] AS max_lag_us, late_sales, early_sales
FROM stores
