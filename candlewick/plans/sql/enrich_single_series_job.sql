WITH series AS (SELECT *, 0 AS series_key, row_number() OVER (ORDER BY bar_id) AS i FROM index_bars)
SELECT bar_id, trading_date, $stored_prices, if(isnan(volume), NULL, volume) AS volume,
       $indicator_names
FROM ($all_indicators)
