SELECT ticker, label, 1 / (1 + exp(-margin)) AS prob, (round(margin, 9) > 0)::INT AS prediction
FROM market_summary JOIN tree_margins USING (ticker)
