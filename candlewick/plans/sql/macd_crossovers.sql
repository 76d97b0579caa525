WITH crossings AS (
    SELECT *, if(macdh_12_26_9 > 0, 'bullish', 'bearish') AS direction
    FROM ($clean_indicators) WHERE abs(macdh_12_26_9) > 1e-6
    QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY i)
)
SELECT bar_id, ticker, trading_date, direction, close_price, macdh_12_26_9,
       i - lag(i) OVER (PARTITION BY ticker ORDER BY i) AS bars_since_previous
FROM crossings
