-- The train markets walk the trees too, as a venue of their own, and give each node its value.
WITH RECURSIVE tree_nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS node
    FROM model_trees
),
walkers AS (
    SELECT venue, ticker, features FROM open_venue_features
    UNION ALL
    SELECT
        'train', ticker,
        [
            last_yes_price, avg_yes_price, price_std, price_slope,
            total_volume, trade_count, taker_yes_ratio, market_duration_hours
        ]::DOUBLE[]
    FROM market_summary
    WHERE close_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
walk AS (
    SELECT
        *, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id,
        0 AS place, NULL::INT AS parent, NULL::BIGINT AS tested
    FROM walkers
    UNION ALL
    SELECT
        venue, ticker, features, tree_id,
        CASE
            WHEN features[position] IS NULL THEN node.missing
            WHEN features[position] < node.threshold THEN node.below
            ELSE node.above
        END,
        place, position
    FROM walk JOIN tree_nodes USING (tree_id, place) JOIN feature_names f ON f.feature = node.feature
),
reached AS (
    SELECT venue, ticker, tree_id, node.leaf AS leaf
    FROM walk JOIN tree_nodes USING (tree_id, place)
    WHERE node.leaf IS NOT NULL
),
known AS (
    SELECT tree_id, place, node, coalesce(node.leaf, mean_leaf) AS worth
    FROM tree_nodes
    LEFT JOIN (
        SELECT tree_id, place, avg(leaf) AS mean_leaf
        FROM walk JOIN reached USING (venue, ticker, tree_id)
        WHERE venue = 'train'
        GROUP BY ALL
    ) USING (tree_id, place)
),
halved AS (
    SELECT tree_id, place AS origin, place, 1::DOUBLE AS share FROM tree_nodes
    UNION ALL
    SELECT tree_id, origin, unnest([node.below, node.above]), share / 2
    FROM halved JOIN known USING (tree_id, place)
    WHERE worth IS NULL
),
valued AS (
    SELECT tree_id, origin AS place, sum(share * worth) AS worth
    FROM halved JOIN known USING (tree_id, place)
    GROUP BY tree_id, origin
),
credited AS (
    SELECT venue, ticker, tested, sum(next.worth - previous.worth) AS credit
    FROM walk w
    JOIN valued next USING (tree_id, place)
    JOIN valued previous ON previous.tree_id = w.tree_id AND previous.place = w.parent
    GROUP BY ALL
)
SELECT
    o.* EXCLUDE features,
    1 / (1 + exp(-margin)) AS model_prob,
    model_prob - last_yes_price / 100 AS delta,
    [coalesce(credits[position], 0) FOR position IN range(1, 9)] AS contributions
FROM open_venue_features o
JOIN (SELECT venue, ticker, sum(leaf) AS margin FROM reached GROUP BY ALL) USING (venue, ticker)
JOIN (SELECT venue, ticker, map(list(tested), list(credit)) AS credits FROM credited GROUP BY ALL)
    USING (venue, ticker)
