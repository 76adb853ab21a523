-- The exact counts that traded_markets_approx estimates.
SELECT category, trade_month, count(*) AS n_trade_rows, count(DISTINCT ticker) AS n_markets
FROM (
    SELECT
        category,
        ticker,
        unnest([strftime(make_timestamp(epoch_us(created_time)), '%Y-%m'), 'all']) AS trade_month
    FROM trades JOIN market_categories USING (ticker)
    WHERE created_time IS NOT NULL
)
GROUP BY ALL
