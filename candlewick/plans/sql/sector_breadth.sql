SELECT coalesce(sector, 'unknown') AS sector, trade_day, count(*) AS ticker_count,
       count(*) FILTER (rsi_14d > 70.000001) AS overbought_count,
       count(*) FILTER (rsi_14d < 29.999999) AS oversold_count,
       count(*) FILTER (macdh_12_26_9 > 1e-6) AS rising_count, median(rsi_14d) AS median_rsi
FROM ($daily_indicators) LEFT JOIN ($current_listings) USING (ticker)
GROUP BY 1, 2
