SELECT
    ticker, title, label, step_idx, grid_time, yes_price, cum_volume,
    market_duration_hours, category
FROM eligible_markets JOIN market_steps USING (ticker)
