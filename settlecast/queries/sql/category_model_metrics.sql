WITH ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank,
        (rank() OVER by_price + count(*) OVER by_price) / 2 AS price_rank
    FROM sound_forecasts JOIN time_split USING (ticker)
    WHERE split = 'test'
    WINDOW
        by_score AS (PARTITION BY model, category ORDER BY prob),
        by_price AS (PARTITION BY model, category ORDER BY last_yes_price)
)
SELECT
    model,
    category,
    count(*) AS n,
    avg(label) AS yes_rate,
    avg(((prob > 0.5)::INT = label)::INT) AS accuracy,
    (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc,
    avg(((last_yes_price > 50)::INT = label)::INT) AS baseline_accuracy,
    (avg(price_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
        AS baseline_auc
FROM ranked
GROUP BY model, category
