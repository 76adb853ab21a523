WITH dated AS (
    SELECT *, max(grid_time) OVER (PARTITION BY ticker) AS close_time FROM market_trajectory
)
SELECT
    ticker, title, category, label, close_time, cutoff_step,
    arg_max(yes_price, step_idx) AS last_yes_price,
    avg(yes_price) AS avg_yes_price,
    stddev_pop(yes_price) AS price_std,
    regr_slope(yes_price, step_idx) AS price_slope,
    max(cum_volume) AS total_volume,
    count(*) AS trade_count,
    market_duration_hours
FROM (SELECT *, unnest([50, 60, 70, 80, 90]) AS cutoff_step FROM dated)
WHERE step_idx <= cutoff_step
GROUP BY ALL
