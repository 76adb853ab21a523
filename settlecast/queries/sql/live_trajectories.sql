SELECT s.*
FROM market_steps s
WHERE ticker IN (SELECT ticker FROM markets WHERE status = 'open')
    AND step_idx <= (SELECT max(step_idx) FROM market_bars b WHERE b.ticker = s.ticker)
