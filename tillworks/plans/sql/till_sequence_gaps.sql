SELECT retailstoreid, workstationid, businessdaydate,
    lag(number) OVER till_day + 1 AS first_missing,
    number - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count
FROM (
    SELECT *, try_cast(regexp_extract(t ->> '$.SequenceNumber', '^\d{1,9}$') AS BIGINT) AS number
    FROM sales
)
WHERE number IS NOT NULL
WINDOW till_day AS (PARTITION BY retailstoreid, workstationid, businessdaydate ORDER BY number)
QUALIFY missing_count > 0
