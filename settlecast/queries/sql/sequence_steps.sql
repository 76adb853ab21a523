SELECT
    ticker,
    step_idx,
    sequence_split AS split,
    yes_price / 99 AS price_norm,
    ln(1 + greatest(cum_volume - lag(cum_volume, 1, 0) OVER in_order, 0)) AS log_volume
FROM market_trajectory JOIN trajectory_sides USING (ticker)
WINDOW in_order AS (PARTITION BY ticker ORDER BY step_idx)
