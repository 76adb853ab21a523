SELECT
    coalesce(c.category, '(none)') AS category,
    CASE
        WHEN c.ticker IS NULL THEN 'unknown_market'
        WHEN e.ticker IS NULL THEN 'ineligible_market'
        WHEN created_time IS NULL OR close_time IS NULL THEN 'no_time'
        WHEN created_time >= close_time THEN 'from_close'
        WHEN open_time IS NULL THEN 'no_open'
        WHEN created_time < open_time THEN 'before_open'
        ELSE 'in_life'
    END AS timing,
    count(*) AS n_trades,
    count(DISTINCT t.ticker) AS n_markets,
    coalesce(sum(t.count), 0)::BIGINT AS contracts
FROM trades t
LEFT JOIN market_categories c ON c.ticker = t.ticker
LEFT JOIN eligible_markets e ON e.ticker = t.ticker
GROUP BY 1, 2
