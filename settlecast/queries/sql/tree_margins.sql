-- The exported trees' log odds for every market with features.
WITH RECURSIVE walk AS (
    SELECT ticker, features, tree_id, nodes[1] AS node
    FROM (
        SELECT
            ticker,
            [
                last_yes_price, avg_yes_price, price_std, price_slope,
                total_volume, trade_count, taker_yes_ratio, market_duration_hours
            ]::DOUBLE[] AS features,
            unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id
        FROM live_market_features
    )
    JOIN model_trees USING (tree_id)
    UNION ALL
    SELECT ticker, features, tree_id, nodes[1 + CASE
        WHEN features[position] IS NULL THEN node.missing
        WHEN features[position] < node.threshold THEN node.below
        ELSE node.above
    END]
    FROM walk JOIN model_trees USING (tree_id) JOIN feature_names f ON f.feature = node.feature
)
SELECT ticker, coalesce(sum(node.leaf), 0) AS margin
FROM live_market_features LEFT JOIN walk USING (ticker)
GROUP BY ticker
