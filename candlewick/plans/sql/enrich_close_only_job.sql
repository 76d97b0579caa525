WITH series AS (
    SELECT *, NULL::DOUBLE AS high_price, NULL::DOUBLE AS low_price, NULL::DOUBLE AS volume,
           ticker AS series_key, row_number() OVER (PARTITION BY ticker ORDER BY bar_id) AS i
    FROM fund_prices WHERE ticker IS NOT NULL
)
SELECT bar_id, ticker, trading_date, close_price, $indicator_names
FROM ($all_indicators)
