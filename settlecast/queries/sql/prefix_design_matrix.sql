WITH dummies AS (
    SELECT list(category ORDER BY category)[2:] AS names FROM sequence_codes
),
inputs AS (
    SELECT
        ticker,
        cutoff_step,
        if(close_time < TIMESTAMPTZ '2025-10-01 00:00:00+00', 'train', 'test') AS split,
        label,
        unnest([
            'last_yes_price', 'avg_yes_price', 'price_std', 'price_slope', 'total_volume',
            'trade_count', 'market_duration_hours'
        ] || ['category_' || name FOR name IN names]) AS feature,
        unnest([
            last_yes_price, avg_yes_price, price_std, price_slope, total_volume,
            trade_count, market_duration_hours
        ]::DOUBLE[] || [(category = name)::DOUBLE FOR name IN names]) AS raw
    FROM (SELECT *, (SELECT names FROM dummies) AS names FROM prefix_features)
    WHERE close_time IS NOT NULL
),
scales AS (
    SELECT
        cutoff_step,
        feature,
        avg(raw) AS center,
        if(min(raw) = max(raw), 1, stddev_pop(raw)) AS spread
    FROM inputs
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT ticker, cutoff_step, split, label, feature, (raw - center) / spread AS value
FROM inputs LEFT JOIN scales USING (cutoff_step, feature)
