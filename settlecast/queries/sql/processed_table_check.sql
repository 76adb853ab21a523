WITH stored AS (
    SELECT unnest(['summary', split]) AS table_name, ticker, label FROM time_split
    UNION ALL
    SELECT 'trajectory', ticker, label FROM market_trajectory
)
SELECT
    table_name,
    count(ticker) AS n_rows,
    if(table_name = 'trajectory', 9, 14) AS n_columns,
    if(
        table_name = 'trajectory',
        'ticker,title,label,step_idx,grid_time,yes_price,cum_volume,market_duration_hours,category',
        'ticker,title,label,close_time,open_time,last_yes_price,avg_yes_price,price_std,'
        || 'price_slope,total_volume,trade_count,taker_yes_ratio,market_duration_hours,category'
    ) AS column_names,
    count(DISTINCT ticker) AS n_markets,
    count(DISTINCT ticker) FILTER (label = 1) AS n_yes_markets,
    count(ticker) = count(DISTINCT ticker) * if(table_name = 'trajectory', 100, 1) AS complete
FROM unnest(['summary', 'trajectory', 'train', 'test']) AS saved (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
