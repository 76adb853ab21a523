WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM time_split
    WHERE split = 'test'
    WINDOW by_score AS (PARTITION BY category ORDER BY last_yes_price)
)
SELECT
    category,
    count(*) AS n,
    avg(((last_yes_price > 50)::INT = label)::INT) AS accuracy,
    (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc,
    avg(label) AS yes_rate
FROM ranked
GROUP BY category
