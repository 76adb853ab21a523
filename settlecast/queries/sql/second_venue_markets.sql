SELECT
    market_id::VARCHAR AS ticker,
    translate(slug, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS event_ticker,
    question AS title,
    if(winner IS NULL, 'open', 'finalized') AS status,
    CASE winner WHEN 'Yes' THEN 'yes' WHEN 'No' THEN 'no' ELSE '' END AS result,
    shares_traded AS volume,
    opening.instant AS open_time,
    closing.instant AS close_time
FROM alt_markets
LEFT JOIN second_venue_times opening ON opening.written = start_date
LEFT JOIN second_venue_times closing ON closing.written = end_date
