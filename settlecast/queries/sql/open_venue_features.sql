-- The eight features of both venues' open markets, under their newest polls.
WITH still_open AS (
    SELECT 'main' AS venue, ticker, open_time, close_time
    FROM market_updates_merge
    WHERE status = 'open'
    UNION ALL
    SELECT 'second', ticker, open_time, close_time FROM second_venue_markets WHERE status = 'open'
),
all_trades AS (
    SELECT 'main' AS venue, * FROM trades
    UNION ALL BY NAME
    SELECT 'second' AS venue, * FROM second_venue_trades
),
per_market AS (
    SELECT
        venue, ticker,
        (epoch_us(close_time) - epoch_us(open_time)) / 3.6e9 AS hours,
        max(created_time) AS last_trade_time,
        first(yes_price ORDER BY created_time, trade_id) AS first_yes_price,
        last(yes_price ORDER BY created_time, trade_id) AS last_yes_price,
        avg(yes_price) AS avg_yes_price,
        stddev_pop(yes_price) AS price_std,
        coalesce(sum(t.count), 0)::BIGINT AS total_volume,
        coalesce(sum(t.count) FILTER (taker_side = 'yes'), 0) AS yes_volume,
        count(*) AS trade_count
    FROM all_trades t JOIN still_open USING (venue, ticker)
    WHERE created_time < close_time
    GROUP BY ALL
)
SELECT
    venue, ticker, last_trade_time, last_yes_price, total_volume, trade_count,
    [
        last_yes_price, avg_yes_price, price_std,
        if(hours < 1, 0, (last_yes_price - first_yes_price) / hours),
        total_volume, trade_count, if(total_volume = 0, 0.5, yes_volume / total_volume), hours
    ]::DOUBLE[] AS features
FROM per_market
WHERE last_yes_price IS NOT NULL
