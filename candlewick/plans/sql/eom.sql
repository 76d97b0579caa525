SELECT bar_id, ticker, trading_date, eom_14d
FROM ($delivered_indicators)
