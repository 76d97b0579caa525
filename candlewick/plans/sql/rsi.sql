SELECT bar_id, ticker, trading_date, rsi_14d
FROM ($delivered_indicators)
