SELECT
    category,
    count(*) AS n_markets,
    avg(label) AS yes_rate,
    100 * count(*) / (SELECT count(*) FROM eligible_markets) AS pct,
    (SELECT avg(label) FROM eligible_markets) AS overall_yes_rate
FROM eligible_markets
GROUP BY category
