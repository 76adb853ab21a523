SELECT feature, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
FROM (SELECT feature FROM feature_names UNION ALL SELECT 'category_code')
LEFT JOIN (SELECT * FROM tabular_inputs WHERE split = 'train') USING (feature)
GROUP BY feature
