WITH settled AS (
    SELECT ticker, (result = 'yes')::INT AS label
    FROM newest_polls
    WHERE status = 'finalized' AND result IN ('yes', 'no') AND volume >= 100
)
SELECT
    model,
    count(*) AS n,
    count(*) FILTER (label = 0 AND NOT prob > 0.5) AS tn,
    count(*) FILTER (label = 0 AND prob > 0.5) AS fp,
    count(*) FILTER (label = 1 AND NOT prob > 0.5) AS fn,
    count(*) FILTER (label = 1 AND prob > 0.5) AS tp,
    (tn + tp) / n AS accuracy
FROM sound_forecasts JOIN settled USING (ticker)
GROUP BY model
