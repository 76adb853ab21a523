SELECT
    column_name,
    n_rows - n_filled AS n_null,
    n_rows,
    column_name IN (
        'ticker', 'label', 'last_yes_price', 'avg_yes_price', 'total_volume', 'trade_count',
        'close_time', 'category'
    ) AS critical,
    NOT critical OR n_null = 0 AS passed
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM market_summary)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
