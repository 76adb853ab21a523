SELECT
    ticker, last_trade_time, last_yes_price,
    1 / (1 + exp(-margin)) AS model_prob,
    model_prob - last_yes_price / 100 AS delta
FROM live_market_features JOIN tree_margins USING (ticker) JOIN markets USING (ticker)
WHERE status = 'open'
