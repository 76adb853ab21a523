SELECT
    ticker, title, (result = 'yes')::INT AS label, open_time, close_time,
    (epoch_us(close_time) - epoch_us(open_time)) / 3.6e9 AS market_duration_hours,
    category
FROM markets JOIN market_categories USING (ticker)
WHERE status = 'finalized' AND result IN ('yes', 'no') AND volume >= 100
