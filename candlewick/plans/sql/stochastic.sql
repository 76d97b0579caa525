SELECT bar_id, ticker, trading_date, stochk_14d, stochd_14d
FROM ($delivered_indicators)
