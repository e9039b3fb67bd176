SELECT retailstoreid, isodow(wall_clock)::INT AS local_weekday, hour(wall_clock)::INT AS local_hour,
    count(*) AS transactions, count(DISTINCT wall_clock::DATE) AS active_days,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT retailstoreid, paid,
        timezone(coalesce(zone.name, 'UTC'), timezone('UTC', end_time)) AS wall_clock
    FROM priced_sales
    LEFT JOIN store_directory ON store_id = retailstoreid
    LEFT JOIN pg_timezone_names() AS zone ON zone.name = time_zone
    WHERE end_time IS NOT NULL
)
GROUP BY ALL
