WITH scaled AS (
    SELECT ticker, feature, (value - center) / spread AS z
    FROM tabular_inputs JOIN tabular_scales USING (feature)
)
SELECT
    ticker, split, label,
    max(z) FILTER (feature = 'last_yes_price') AS z_last_yes_price,
    max(z) FILTER (feature = 'avg_yes_price') AS z_avg_yes_price,
    max(z) FILTER (feature = 'price_std') AS z_price_std,
    max(z) FILTER (feature = 'price_slope') AS z_price_slope,
    max(z) FILTER (feature = 'total_volume') AS z_total_volume,
    max(z) FILTER (feature = 'trade_count') AS z_trade_count,
    max(z) FILTER (feature = 'taker_yes_ratio') AS z_taker_yes_ratio,
    max(z) FILTER (feature = 'market_duration_hours') AS z_market_duration_hours,
    max(z) FILTER (feature = 'category_code') AS z_category_code
FROM time_split JOIN scaled USING (ticker)
GROUP BY ALL
