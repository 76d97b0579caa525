SELECT bar_id, ticker, trading_date, close_price, i AS bar_count, $indicator_names
FROM ($clean_indicators)
QUALIFY i = max(i) OVER (PARTITION BY ticker)
