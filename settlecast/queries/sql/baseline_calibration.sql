SELECT price_bin AS bin, n_markets AS n, mean_prob, yes_rate FROM yes_rate_by_price
