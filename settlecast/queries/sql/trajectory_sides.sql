WITH times AS (
    SELECT
        ticker,
        max(grid_time) AS latest,
        max(grid_time) FILTER (step_idx = 99) AS final,
        TIMESTAMPTZ '2025-10-01 00:00:00+00' AS cutoff
    FROM market_trajectory
    GROUP BY ticker
)
SELECT
    e.*,
    CASE WHEN close_time < cutoff THEN 'train' WHEN close_time >= cutoff THEN 'test' ELSE 'none' END
        AS true_split,
    CASE WHEN latest < cutoff THEN 'train' WHEN latest >= cutoff THEN 'test' ELSE 'none' END
        AS prefix_split,
    if(final < cutoff, 'train', 'test') AS sequence_split
FROM eligible_markets e JOIN times USING (ticker)
