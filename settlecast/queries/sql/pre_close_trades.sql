SELECT ticker, trade_id, created_time, yes_price, t.count, taker_side, open_time, close_time
FROM trades t JOIN eligible_markets USING (ticker)
WHERE created_time < close_time
