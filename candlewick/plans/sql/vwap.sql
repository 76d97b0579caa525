SELECT bar_id, ticker, trading_date, vwap_20d
FROM ($delivered_indicators)
