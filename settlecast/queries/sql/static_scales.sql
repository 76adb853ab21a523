SELECT feature, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
FROM unnest(['log_hours', 'category_code']) AS names (feature)
LEFT JOIN (SELECT * FROM static_inputs WHERE split = 'train') USING (feature)
GROUP BY feature
