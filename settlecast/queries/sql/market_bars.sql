-- The bars of all markets, whatever their status.
SELECT
    ticker,
    (
        100 * (epoch_us(t.created_time) - epoch_us(open_time))::HUGEINT
        // (epoch_us(close_time) - epoch_us(open_time))
    )::INT AS step_idx,
    last(yes_price ORDER BY t.created_time, trade_id) FILTER (yes_price IS NOT NULL) AS price,
    coalesce(sum(t.count), 0)::BIGINT AS volume,
    count(*) AS n_trades
FROM trades t JOIN markets USING (ticker)
WHERE open_time <= t.created_time AND t.created_time < close_time
GROUP BY 1, 2
