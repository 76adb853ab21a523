SELECT * FROM feature_values
UNION ALL
SELECT ticker, split, 'category_code', code FROM time_split JOIN tabular_codes USING (category)
