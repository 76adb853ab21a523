WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM market_trajectory
    WHERE ticker IN (SELECT ticker FROM trajectory_sides WHERE prefix_split = 'test')
    WINDOW by_score AS (PARTITION BY step_idx ORDER BY yes_price)
)
SELECT
    step_idx,
    count(*) AS n_test,
    avg(((yes_price > 50)::INT = label)::INT) AS accuracy,
    (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc,
    coalesce(avg(label) FILTER (yes_price > 50), 0) AS yes_precision,
    coalesce(avg((yes_price > 50)::INT) FILTER (label = 1), 0) AS yes_recall
FROM ranked
GROUP BY step_idx
