SELECT bar_id, ticker, trading_date, adi
FROM ($delivered_indicators)
