SELECT
    coalesce(strftime(make_timestamp(epoch_us(created_time)), '%Y-%m-%d'), 'unknown') AS trade_day,
    count(*) AS n_trades,
    count(DISTINCT ticker) AS n_markets,
    coalesce(sum(t.count), 0)::BIGINT AS contracts
FROM (SELECT DISTINCT * FROM trades) t
GROUP BY 1
