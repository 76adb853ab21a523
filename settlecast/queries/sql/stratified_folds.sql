SELECT
    ticker,
    label,
    row_number() OVER in_order - 1 AS position,
    (ntile(3) OVER in_order - 1)::INT AS fold
FROM time_split
WHERE split = 'train'
WINDOW in_order AS (PARTITION BY label ORDER BY close_time, ticker)
