SELECT row_number() OVER (ORDER BY n_markets DESC, category)::INT AS position, *
FROM category_yes_rates
QUALIFY position <= 15
