SELECT feature, position
FROM unnest([
    'last_yes_price', 'avg_yes_price', 'price_std', 'price_slope',
    'total_volume', 'trade_count', 'taker_yes_ratio', 'market_duration_hours'
]) WITH ORDINALITY AS names (feature, position)
