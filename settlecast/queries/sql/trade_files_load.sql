SELECT
    trade_id,
    ticker,
    count(*) AS n_copies,
    any_value(CASE
        WHEN ticker NOT IN (SELECT ticker FROM markets) THEN 'unknown_market'
        WHEN created_time IS NULL THEN 'missing_time'
        WHEN yes_price IS NULL OR yes_price NOT BETWEEN 1 AND 99 THEN 'bad_price'
        WHEN no_price IS NULL OR no_price <> 100 - yes_price THEN 'bad_price'
        WHEN t.count IS NULL OR t.count < 0 THEN 'bad_count'
        WHEN taker_side IS NULL OR taker_side NOT IN ('yes', 'no') THEN 'bad_side'
        ELSE 'accepted'
    END) AS verdict
FROM trades t
GROUP BY trade_id, ticker
