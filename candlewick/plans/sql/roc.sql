SELECT bar_id, ticker, trading_date, roc_12d
FROM ($delivered_indicators)
