-- The 100 steps of all markets, whatever their status. An offset of 100,000,000 is one second.
WITH grid AS (
    SELECT
        ticker,
        open_time,
        (epoch_us(close_time) - epoch_us(open_time))::HUGEINT AS lifetime,
        unnest(range(100))::INT AS step_idx
    FROM markets
),
rounded AS (
    SELECT
        *,
        abs(step_idx * lifetime) // 100000000 AS whole,
        abs(step_idx * lifetime) % 100000000 AS rest,
        sign(lifetime) * (whole + (rest > 50000000 OR (rest = 50000000 AND whole % 2 = 1))::INT)
            AS offset_seconds
    FROM grid
)
SELECT
    ticker,
    step_idx,
    make_timestamptz((epoch_us(open_time) + offset_seconds * 1000000)::BIGINT) AS grid_time,
    coalesce(last_value(price IGNORE NULLS) OVER so_far, 50) AS yes_price,
    coalesce(sum(volume) OVER so_far, 0)::BIGINT AS cum_volume
FROM rounded LEFT JOIN market_bars USING (ticker, step_idx)
WINDOW so_far AS (PARTITION BY ticker ORDER BY step_idx)
