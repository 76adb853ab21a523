WITH per_market AS (
    SELECT
        ticker,
        (epoch_us(m.close_time) - epoch_us(m.open_time)) / 3.6e9 AS market_duration_hours,
        max(t.created_time) AS last_trade_time,
        first(yes_price ORDER BY t.created_time, trade_id) AS first_yes_price,
        last(yes_price ORDER BY t.created_time, trade_id) AS last_yes_price,
        avg(yes_price) AS avg_yes_price,
        stddev_pop(yes_price) AS price_std,
        coalesce(sum(t.count), 0)::BIGINT AS total_volume,
        coalesce(sum(t.count) FILTER (taker_side = 'yes'), 0) AS yes_volume,
        count(*) AS trade_count
    FROM trades t JOIN markets m USING (ticker)
    WHERE t.created_time < m.close_time
    GROUP BY ALL
)
SELECT
    ticker, last_trade_time,
    last_yes_price, avg_yes_price, price_std,
    if(market_duration_hours < 1, 0, (last_yes_price - first_yes_price) / market_duration_hours)
        AS price_slope,
    total_volume, trade_count,
    if(total_volume = 0, 0.5, yes_volume / total_volume) AS taker_yes_ratio,
    market_duration_hours
FROM per_market
WHERE last_yes_price IS NOT NULL
