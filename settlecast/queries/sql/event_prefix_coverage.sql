WITH series AS (
    SELECT event_prefix, category, count(*) AS n_markets, avg(label) AS yes_rate
    FROM eligible_markets JOIN market_categories USING (ticker, category)
    GROUP BY ALL
)
SELECT
    event_prefix, category, n_markets, yes_rate,
    count(priority) AS n_rules,
    min(priority) AS winning_priority,
    count(DISTINCT group_label) > 1 AS conflicting
FROM series LEFT JOIN category_patterns ON contains(event_prefix, prefix)
GROUP BY ALL
