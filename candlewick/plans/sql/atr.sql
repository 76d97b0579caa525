SELECT bar_id, ticker, trading_date, atr_14d
FROM ($delivered_indicators)
