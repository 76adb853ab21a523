WITH calls AS (
    SELECT *, (prob > 0.5)::INT AS called, unnest([0, 1]) AS class FROM settled_forecasts
),
classes AS (
    SELECT
        model,
        if(class = 1, 'YES', 'NO') AS line,
        coalesce(avg((label = class)::INT) FILTER (called = class), 0) AS p,
        coalesce(avg((called = class)::INT) FILTER (label = class), 0) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1,
        count(*) FILTER (label = class) AS support
    FROM calls
    GROUP BY model, class
)
SELECT model, line, p AS "precision", r AS recall, f1, support
FROM classes
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes
GROUP BY model
UNION ALL
SELECT
    model, 'weighted avg',
    weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f1, support),
    sum(support)::BIGINT
FROM classes
GROUP BY model
