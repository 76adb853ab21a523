SELECT
    ticker,
    m.volume AS listed_volume,
    s.total_volume AS summary_volume,
    t.cum_volume AS trajectory_volume,
    s.last_yes_price AS summary_price,
    t.yes_price AS trajectory_price,
    m.volume - t.cum_volume AS unexplained_volume,
    CASE
        WHEN s.label IS NULL THEN 'not_in_summary'
        WHEN s.total_volume <> t.cum_volume THEN 'volume_differs'
        WHEN s.last_yes_price <> t.yes_price THEN 'price_differs'
        ELSE 'equal'
    END AS verdict
FROM market_trajectory t JOIN markets m USING (ticker) LEFT JOIN market_summary s USING (ticker)
WHERE step_idx = 99
