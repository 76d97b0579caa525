SELECT bar_id, ticker, trading_date, cmf_20d
FROM ($delivered_indicators)
