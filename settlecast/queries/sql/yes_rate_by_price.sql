SELECT
    greatest(last_yes_price - 1, 0) // 5 AS price_bin,
    count(*) AS n_markets,
    avg(label) AS yes_rate,
    avg(last_yes_price / 100) AS mean_prob
FROM time_split
WHERE split = 'test' AND last_yes_price BETWEEN 0 AND 100
GROUP BY 1
