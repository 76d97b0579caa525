SELECT bar_id, ticker, trading_date, open_price, high_price, low_price, close_price, volume,
       exchange_code, remark, $indicator_names
FROM ($delivered_indicators)
