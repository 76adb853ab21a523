WITH settled AS (
    SELECT volume, (result = 'yes')::INT AS label
    FROM markets
    WHERE status = 'finalized' AND result IN ('yes', 'no')
)
SELECT
    (SELECT count(*) FROM markets) AS n_markets,
    (SELECT count(*) FROM settled) AS n_settled,
    (SELECT avg(label) FROM settled) AS settled_yes_rate,
    (SELECT count(*) FROM settled WHERE volume >= 100) AS n_eligible,
    (SELECT avg(label) FROM settled WHERE volume >= 100) AS eligible_yes_rate,
    count(*) AS n_trade_rows,
    count(DISTINCT trade_id) AS n_trades,
    count(DISTINCT ticker) AS n_traded_tickers,
    min(created_time) AS first_trade_time,
    max(created_time) AS last_trade_time
FROM trades
