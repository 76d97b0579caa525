WITH series AS (
    SELECT *, ticker AS series_key, row_number() OVER (PARTITION BY ticker ORDER BY bar_start) AS i
    FROM (
        SELECT ticker, time_bucket(INTERVAL 5 MINUTE, traded_at) AS bar_start, $trade_bar_columns
        FROM ($valid_trades) GROUP BY ALL
    )
)
SELECT ticker, bar_start, open_price, high_price, low_price, close_price, volume, trade_count,
       $indicator_names
FROM ($all_indicators)
