SELECT *, if(close_time < TIMESTAMPTZ '2025-01-01 00:00:00+00', 'train', 'test') AS split
FROM market_summary
