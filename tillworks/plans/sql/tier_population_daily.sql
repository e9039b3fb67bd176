WITH calendar AS (
    SELECT unnest(generate_series(
        min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY
    ))::DATE AS as_of_date
    FROM tier_events
),
standings AS (
    SELECT as_of_date, party_id, arg_max(tier, event_no) AS tier, max(event_time)::DATE AS last_day
    FROM calendar JOIN tier_events ON event_time::DATE <= as_of_date GROUP BY ALL
)
SELECT as_of_date, tier, count(*) AS parties,
    count(*) FILTER (as_of_date - last_day < 30) AS active_parties
FROM standings GROUP BY ALL
