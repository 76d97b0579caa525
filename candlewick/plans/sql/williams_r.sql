SELECT bar_id, ticker, trading_date, wr_14d
FROM ($delivered_indicators)
