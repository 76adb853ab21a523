SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS code
FROM eligible_markets
GROUP BY category
