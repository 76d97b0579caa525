SELECT bar_id, ticker, trading_date, CASE
    WHEN 30 - rsi_14d > 1e-6 AND 20 - stochk_14d > 1e-6 AND bbl_20d - c > 1e-6 THEN 'oversold'
    WHEN rsi_14d - 70 > 1e-6 AND stochk_14d - 80 > 1e-6 AND c - bbh_20d > 1e-6 THEN 'overbought'
END AS side, close_price, rsi_14d, stochk_14d, if(side = 'oversold', bbl_20d, bbh_20d) AS band
FROM ($clean_indicators)
WHERE side IS NOT NULL
