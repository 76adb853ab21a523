SELECT
    category,
    count(*) AS n_markets,
    count(*) FILTER (label = 1) AS n_yes,
    count(*) FILTER (label = 0) AS n_no,
    avg(label) AS yes_rate
FROM market_summary
GROUP BY category
