WITH offences AS (
    SELECT ticker, unnest([
        if(status IS NULL OR status NOT IN ('open', 'closed', 'finalized'), 'bad_status', NULL),
        if(result IS NULL OR result NOT IN ('yes', 'no', ''), 'bad_result', NULL),
        if(status = 'finalized' AND coalesce(result, '') NOT IN ('yes', 'no'), 'no_outcome', NULL),
        if(volume IS NULL OR volume < 0, 'bad_volume', NULL),
        if(last_price < 1 OR last_price > 99, 'bad_last_price', NULL),
        if(open_time IS NULL OR close_time IS NULL, 'missing_time', NULL),
        if(close_time <= open_time, 'empty_lifetime', NULL)
    ]) AS rule
    FROM markets
)
SELECT
    rule,
    count(ticker) AS n_bad,
    (SELECT count(*) FROM markets) AS n_rows,
    min(ticker) AS first_ticker
FROM unnest([
    'bad_status', 'bad_result', 'no_outcome', 'bad_volume', 'bad_last_price', 'missing_time',
    'empty_lifetime'
]) AS rules (rule)
LEFT JOIN offences USING (rule)
GROUP BY rule
