SELECT
    coalesce(later.ticker, earlier.ticker) AS ticker,
    later.* EXCLUDE (ticker),
    CASE
        WHEN earlier.ticker IS NULL THEN 'inserted'
        WHEN later.ticker IS NULL THEN 'deleted'
        WHEN later.ticker IN (SELECT ticker FROM market_updates) THEN 'replaced'
        ELSE 'kept'
    END AS action
FROM market_summary earlier FULL JOIN merged_summary later ON later.ticker = earlier.ticker
