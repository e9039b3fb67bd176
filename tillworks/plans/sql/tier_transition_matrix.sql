SELECT month_start, from_tier, tier AS to_tier, count(*) AS transitions,
    count(DISTINCT party_id) AS parties,
    count(*) FILTER (loyalty_member_previous_tier <> from_tier) AS contradicted,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_tier) AS transition_share
FROM (SELECT *, date_trunc('month', event_time)::DATE AS month_start FROM tier_events)
WHERE event_no > 1 GROUP BY month_start, from_tier, tier
