SELECT model, prob, label
FROM sound_forecasts JOIN eligible_markets USING (ticker)
WHERE close_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
