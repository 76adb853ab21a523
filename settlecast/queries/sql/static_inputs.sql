SELECT
    ticker,
    sequence_split AS split,
    label,
    unnest(['log_hours', 'category_code']) AS feature,
    unnest([ln(1 + if(market_duration_hours < 0, 0, market_duration_hours)), code]) AS value
FROM trajectory_sides JOIN sequence_codes USING (category)
