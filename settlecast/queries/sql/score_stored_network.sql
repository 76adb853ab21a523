WITH inputs AS (
    SELECT ticker, unnest(range(1, 10)) AS unit, coalesce(unnest([
        z_last_yes_price, z_avg_yes_price, z_price_std, z_price_slope, z_total_volume,
        z_trade_count, z_taker_yes_ratio, z_market_duration_hours, z_category_code
    ]), 0) AS value
    FROM tabular_features
),
layer1 AS (
    SELECT ticker, w.row_no AS unit, greatest(sum(w.cell * value) + b.cell, 0) AS value
    FROM inputs
    JOIN weight_cells w ON w.tensor = 'net_w1' AND w.col_no = unit
    JOIN weight_cells b ON b.tensor = 'net_b1' AND b.row_no = w.row_no
    GROUP BY ticker, w.row_no, b.cell
),
layer2 AS (
    SELECT ticker, w.row_no AS unit, greatest(sum(w.cell * value) + b.cell, 0) AS value
    FROM layer1
    JOIN weight_cells w ON w.tensor = 'net_w2' AND w.col_no = unit
    JOIN weight_cells b ON b.tensor = 'net_b2' AND b.row_no = w.row_no
    GROUP BY ticker, w.row_no, b.cell
),
layer3 AS (
    SELECT ticker, w.row_no AS unit, sum(w.cell * value) + b.cell AS value
    FROM layer2
    JOIN weight_cells w ON w.tensor = 'net_w3' AND w.col_no = unit
    JOIN weight_cells b ON b.tensor = 'net_b3' AND b.row_no = w.row_no
    GROUP BY ticker, w.row_no, b.cell
)
SELECT ticker, split, label, 1 / (1 + exp(-value)) AS prob, (prob > 0.5)::INT AS prediction
FROM tabular_features JOIN layer3 USING (ticker)
