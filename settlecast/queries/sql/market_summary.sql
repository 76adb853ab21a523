SELECT
    ticker, title, label, close_time, open_time,
    f.* EXCLUDE (ticker, last_trade_time),
    category
FROM eligible_markets JOIN live_market_features f USING (ticker)
