-- The exact AUC that auc_approx encloses.
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM settled_forecasts
    WINDOW by_score AS (PARTITION BY model ORDER BY prob)
)
SELECT
    model,
    count(*) FILTER (label = 1) AS n_yes,
    count(*) FILTER (label = 0) AS n_no,
    (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
FROM ranked
GROUP BY model
