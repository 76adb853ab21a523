WITH venues AS (
    SELECT 'main' AS venue, * FROM market_summary
    UNION ALL
    SELECT 'second', * FROM second_venue_summary
),
grouped AS (
    SELECT venue, unnest([category, '(all)']) AS category, label, last_yes_price
    FROM venues
    WHERE close_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM grouped
    WINDOW by_score AS (PARTITION BY venue, category ORDER BY last_yes_price)
)
SELECT
    venue,
    category,
    count(*) AS n,
    avg(label) AS yes_rate,
    avg(last_yes_price / 100) AS mean_prob,
    avg(((last_yes_price > 50)::INT = label)::INT) AS accuracy,
    (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM ranked
GROUP BY venue, category
