WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM time_split
    WHERE split = 'test'
    WINDOW by_score AS (ORDER BY last_yes_price)
)
SELECT
    'Naive Baseline' AS model,
    count(*) AS n_test,
    avg(((last_yes_price > 50)::INT = label)::INT) AS accuracy,
    (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc,
    count(*) FILTER (label = 0 AND NOT last_yes_price > 50) AS tn,
    count(*) FILTER (label = 0 AND last_yes_price > 50) AS fp,
    count(*) FILTER (label = 1 AND NOT last_yes_price > 50) AS fn,
    count(*) FILTER (label = 1 AND last_yes_price > 50) AS tp
FROM ranked
