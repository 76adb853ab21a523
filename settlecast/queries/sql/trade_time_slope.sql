WITH points AS (
    SELECT
        ticker, price_slope, yes_price,
        (epoch_us(created_time) - min(epoch_us(created_time)) OVER (PARTITION BY ticker)) / 3.6e9
            AS hours
    FROM market_summary JOIN trades USING (ticker)
    WHERE created_time < close_time AND yes_price IS NOT NULL
)
SELECT
    ticker,
    count(*) AS n_points,
    if(max(hours) = 0 OR min(yes_price) = max(yes_price), 0, regr_slope(yes_price, hours))
        AS time_slope,
    price_slope AS endpoint_slope
FROM points
GROUP BY ticker, price_slope
