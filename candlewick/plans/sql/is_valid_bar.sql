ticker <> '' AND trading_date IS NOT NULL AND isfinite(high_price)
AND 0 < low_price AND low_price <= close_price AND close_price <= high_price AND volume >= 0
