SELECT bar_id, ticker, trading_date, bbh_20d, bbl_20d, bbw_20d
FROM ($delivered_indicators)
