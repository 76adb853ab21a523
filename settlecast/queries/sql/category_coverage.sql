SELECT
    category,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    n_train > 0 AND n_test = 0 AS missing_in_test
FROM time_split
GROUP BY category
