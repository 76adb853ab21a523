SELECT *
FROM market_updates
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, update_id DESC) = 1
