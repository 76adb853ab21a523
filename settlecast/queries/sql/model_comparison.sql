WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM sound_forecasts JOIN time_split USING (ticker)
    WHERE split = 'test'
    WINDOW by_score AS (PARTITION BY model ORDER BY prob)
)
SELECT 0 AS position, model, n_test AS n, accuracy, auc
FROM baseline_evaluation
UNION ALL
SELECT
    row_number() OVER (ORDER BY model)::INT,
    model,
    count(*),
    avg(((prob > 0.5)::INT = label)::INT),
    (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
FROM ranked
GROUP BY model
