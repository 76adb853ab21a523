SELECT
    model,
    inclusive,
    count(*) FILTER (label = 0 AND NOT calls_yes) AS tn,
    count(*) FILTER (label = 0 AND calls_yes) AS fp,
    count(*) FILTER (label = 1 AND NOT calls_yes) AS fn,
    count(*) FILTER (label = 1 AND calls_yes) AS tp
FROM (
    SELECT *, unnest([false, true]) AS inclusive, unnest([prob > 0.5, prob >= 0.5]) AS calls_yes
    FROM settled_forecasts
)
GROUP BY ALL
