WITH open_values AS (
    SELECT
        ticker,
        last_yes_price,
        unnest(range(1, 9)) AS position,
        unnest([
            last_yes_price, avg_yes_price, price_std, price_slope,
            total_volume, trade_count, taker_yes_ratio, market_duration_hours
        ]::DOUBLE[]) AS value
    FROM live_market_features JOIN markets USING (ticker)
    WHERE status = 'open'
),
parts AS (
    SELECT *, coalesce(w.cell * (value - c.cell) / s.cell, 0) AS part
    FROM open_values
    JOIN feature_names USING (position)
    JOIN weight_cells w ON w.tensor = 'linear_w' AND w.col_no = position
    JOIN weight_cells c ON c.tensor = 'linear_center' AND c.col_no = position
    JOIN weight_cells s ON s.tensor = 'linear_spread' AND s.col_no = position
),
scored AS (
    SELECT
        ticker,
        last_yes_price,
        sum(part) + (SELECT cell FROM weight_cells WHERE tensor = 'linear_b') AS margin,
        first(feature ORDER BY abs(part) DESC, position) AS top_feature,
        first(part ORDER BY abs(part) DESC, position) AS top_contribution
    FROM parts
    GROUP BY ticker, last_yes_price
)
SELECT
    ticker,
    last_yes_price,
    1 / (1 + exp(-margin)) AS model_prob,
    model_prob - last_yes_price / 100 AS delta,
    top_feature,
    top_contribution
FROM scored
