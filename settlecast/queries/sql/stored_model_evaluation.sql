WITH predicted AS (
    SELECT 'network' AS model, ticker, label, prob, prediction FROM score_stored_network
    UNION ALL
    SELECT 'trees', ticker, label, prob, prediction FROM score_stored_trees
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM predicted
    WHERE ticker IN (SELECT ticker FROM time_split WHERE split = 'test')
    WINDOW by_score AS (PARTITION BY model ORDER BY round(prob, 9))
)
SELECT
    model,
    count(ticker) AS n_test,
    avg((prediction = label)::INT) AS accuracy,
    (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc,
    coalesce(avg(label) FILTER (prediction = 1), 0) AS yes_precision,
    coalesce(avg((prediction = 1)::INT) FILTER (label = 1), 0) AS yes_recall,
    coalesce(2 * yes_precision * yes_recall / nullif(yes_precision + yes_recall, 0), 0) AS yes_f1
FROM unnest(['network', 'trees']) AS models (model) LEFT JOIN ranked USING (model)
GROUP BY model
