SELECT bar_id, ticker, trading_date, obv
FROM ($delivered_indicators)
