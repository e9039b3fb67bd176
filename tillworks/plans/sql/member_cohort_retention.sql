WITH parties AS (
    SELECT party_id, list(date_trunc('week', event_time)::DATE) AS weeks,
        list_min(weeks) AS cohort_week
    FROM tier_events GROUP BY party_id
),
followed AS (
    SELECT *, unnest(generate_series(
        0, ((SELECT max(event_time)::DATE FROM tier_events) - cohort_week) // 7
    ))::INT AS week_offset
    FROM parties
)
SELECT cohort_week, week_offset, count(*) AS cohort_size,
    count(*) FILTER (list_contains(weeks, cohort_week + 7 * week_offset)) AS active_parties,
    active_parties / cohort_size AS retention
FROM followed GROUP BY cohort_week, week_offset
