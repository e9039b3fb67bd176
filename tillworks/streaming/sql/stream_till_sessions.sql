WITH paused AS (
    SELECT retailstoreid, workstationid, end_time, paid,
        end_time > INTERVAL 300 SECONDS + lag(end_time)
            OVER (PARTITION BY retailstoreid, workstationid ORDER BY end_time) AS opens
    FROM priced_sales WHERE end_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY retailstoreid, workstationid ORDER BY end_time) AS session_no
    FROM paused
)
SELECT retailstoreid, workstationid, min(end_time) AS session_start, max(end_time) AS session_end,
    count(*) AS transactions, coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue
FROM numbered GROUP BY retailstoreid, workstationid, session_no
