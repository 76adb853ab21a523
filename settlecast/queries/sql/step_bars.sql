SELECT *
FROM market_bars
WHERE ticker IN (SELECT ticker FROM eligible_markets)
