SELECT bar_id, ticker, trading_date, $stored_prices, volume, exchange_code, remark, $indicator_names
FROM ($delivered_indicators)
