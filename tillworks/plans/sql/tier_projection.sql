WITH RECURSIVE tiers(tier) AS (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')),
events AS (
    SELECT *, date_trunc('week', event_time)::DATE AS week FROM tier_events JOIN tiers USING (tier)
),
calendar AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS week FROM events
),
standings AS MATERIALIZED (
    SELECT *, lead(tier) OVER (PARTITION BY party_id ORDER BY week) AS target
    FROM (
        SELECT c.week, party_id, arg_max(tier, event_no) AS tier
        FROM calendar c JOIN events e ON e.week <= c.week GROUP BY ALL
    )
),
chances AS MATERIALIZED (
    SELECT a.tier, b.tier AS target,
        coalesce(avg((s.target = b.tier)::INT), (a.tier = b.tier)::INT) AS chance
    FROM tiers a CROSS JOIN tiers b LEFT JOIN standings s ON s.tier = a.tier
    GROUP BY a.tier, b.tier
),
projected AS (
    SELECT 0 AS weeks_ahead, tier,
        (count(party_id) FILTER (target IS NULL))::DOUBLE AS expected_parties
    FROM tiers LEFT JOIN standings USING (tier) GROUP BY tier
    UNION ALL
    SELECT weeks_ahead + 1, target, sum(expected_parties * chance)
    FROM projected JOIN chances USING (tier) WHERE weeks_ahead < 13 GROUP BY ALL
)
SELECT * FROM projected
