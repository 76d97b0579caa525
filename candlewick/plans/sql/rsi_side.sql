CASE WHEN rsi_14d > 70.000001 THEN 'overbought' WHEN rsi_14d < 29.999999 THEN 'oversold' END
