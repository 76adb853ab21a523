WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM sound_forecasts JOIN stratified_folds USING (ticker)
    WINDOW by_score AS (PARTITION BY model, fold ORDER BY prob)
),
per_fold AS (
    SELECT
        model,
        (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc,
        coalesce(avg(label) FILTER (prob >= 0.5), 0) AS yes_precision,
        coalesce(avg((prob >= 0.5)::INT) FILTER (label = 1), 0) AS yes_recall
    FROM ranked
    GROUP BY model, fold
    HAVING count(DISTINCT label) = 2
)
SELECT
    model,
    count(*)::INT AS n_folds,
    avg(auc) AS mean_auc,
    stddev_pop(auc) AS std_auc,
    avg(yes_precision) AS mean_precision,
    avg(yes_recall) AS mean_recall,
    rank() OVER (ORDER BY round(avg(auc), 9) DESC)::INT AS auc_rank
FROM per_fold
GROUP BY model
