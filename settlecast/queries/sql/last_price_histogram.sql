WITH bucketed AS (
    SELECT ticker, greatest(last_yes_price - 1, 0) // 10 AS bucket
    FROM market_summary
    WHERE last_yes_price BETWEEN 0 AND 100
)
SELECT
    bucket::INT AS bucket,
    concat(10 * bucket, '-', 10 * bucket + 10) AS bucket_label,
    count(ticker) AS n_markets,
    count(ticker) / nullif((SELECT count(*) FROM bucketed), 0) AS share
FROM range(10) AS buckets (bucket) LEFT JOIN bucketed USING (bucket)
GROUP BY bucket
