SELECT
    model,
    greatest(ceil(prob * 20) - 1, 0)::INT AS bin,
    count(*) AS n,
    avg(prob) AS mean_prob,
    avg(label) AS yes_rate
FROM settled_forecasts
GROUP BY ALL
