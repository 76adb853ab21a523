SELECT * FROM forecasts WHERE prob BETWEEN 0 AND 1 AND NOT isnan(prob)
