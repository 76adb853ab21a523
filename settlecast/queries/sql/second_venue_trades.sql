WITH fills AS (
    SELECT DISTINCT
        *, floor(if(outcome = 'Yes', price_mills, 1000 - price_mills) / 10 + 0.5)::INT AS cents
    FROM alt_fills
    WHERE outcome IN ('Yes', 'No')
)
SELECT
    fill_id::VARCHAR AS trade_id,
    market_id::VARCHAR AS ticker,
    shares AS count,
    CASE WHEN cents < 1 THEN 1 WHEN cents > 99 THEN 99 ELSE cents END AS yes_price,
    100 - yes_price AS no_price,
    CASE
        WHEN side || ' ' || outcome IN ('BUY Yes', 'SELL No') THEN 'yes'
        WHEN side || ' ' || outcome IN ('BUY No', 'SELL Yes') THEN 'no'
    END AS taker_side,
    make_timestamptz(if(epoch_seconds BETWEEN 0 AND 4102444799, epoch_seconds, NULL) * 1000000)
        AS created_time
FROM fills
