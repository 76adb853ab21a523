WITH thresholds AS (
    SELECT model, prob AS threshold, sum(label) AS n_yes, sum(1 - label) AS n_no
    FROM settled_forecasts
    WHERE model IN (SELECT model FROM settled_forecasts GROUP BY ALL HAVING min(label) < max(label))
    GROUP BY ALL
),
corners AS (
    SELECT
        model,
        threshold,
        sum(n_no) OVER falling / sum(n_no) OVER (PARTITION BY model) AS fpr,
        sum(n_yes) OVER falling / sum(n_yes) OVER (PARTITION BY model) AS tpr
    FROM thresholds
    WINDOW falling AS (PARTITION BY model ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
        OR [n_yes, n_no] IS DISTINCT FROM lead([n_yes, n_no]) OVER falling
)
SELECT
    model,
    row_number() OVER (PARTITION BY model ORDER BY threshold DESC) AS point_idx,
    threshold, fpr, tpr
FROM corners
UNION ALL
SELECT DISTINCT model, 0, NULL, 0, 0 FROM corners
