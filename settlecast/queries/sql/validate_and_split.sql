SELECT
    split,
    count(ticker) AS n_markets,
    count(*) FILTER (label = 1) AS n_yes,
    avg(label) AS yes_rate,
    avg(((last_yes_price > 50)::INT = label)::INT) AS naive_accuracy,
    count(DISTINCT category) AS n_categories,
    min(close_time) AS first_close,
    max(close_time) AS last_close
FROM unnest(['train', 'test']) AS sides (split) LEFT JOIN time_split USING (split)
GROUP BY split
