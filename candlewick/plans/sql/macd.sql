SELECT bar_id, ticker, trading_date, macd_12_26, macds_9d, macdh_12_26_9
FROM ($delivered_indicators)
