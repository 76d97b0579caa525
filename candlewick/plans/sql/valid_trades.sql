SELECT DISTINCT * FROM trade_ticks
WHERE ticker <> '' AND traded_at IS NOT NULL AND isfinite(price) AND price > 0 AND quantity > 0
