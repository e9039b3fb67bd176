WITH placed AS (
    SELECT date_trunc('month', business_date)::DATE AS month_start, paid, retailstoreid AS store,
        coalesce(store_region, 'unknown') AS region, coalesce(store_state, 'unknown') AS state
    FROM archived_events LEFT JOIN store_directory ON store_id = retailstoreid
    WHERE business_date IS NOT NULL
)
SELECT month_start,
    ['store', 'state', 'region', 'chain'][bit_count(grouping(region, state, store)) + 1] AS grain,
    coalesce(region, '*') AS store_region, coalesce(state, '*') AS store_state,
    coalesce(store, '*') AS store_id, count(*) AS transactions,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue
FROM placed GROUP BY month_start, ROLLUP (region, state, store)
