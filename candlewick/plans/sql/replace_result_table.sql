WITH series AS (
    SELECT *, ticker AS series_key, row_number() OVER (PARTITION BY ticker ORDER BY bar_id) AS i
    FROM bar_updates WHERE ticker IS NOT NULL
)
SELECT bar_id, ticker, trading_date, $stored_prices, volume, exchange_code, remark, $indicator_names
FROM ($all_indicators)
