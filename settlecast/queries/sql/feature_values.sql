SELECT ticker, split, feature, value
FROM (
    SELECT
        ticker,
        split,
        unnest(range(1, 9)) AS position,
        unnest([
            last_yes_price, avg_yes_price, price_std, price_slope,
            total_volume, trade_count, taker_yes_ratio, market_duration_hours
        ]::DOUBLE[]) AS value
    FROM time_split
)
JOIN feature_names USING (position)
