WITH marked AS (
    SELECT *, lead(trading_date, 5) OVER w AS confirmed_at, CASE
        WHEN count(c) OVER around < 10 THEN NULL
        WHEN c > max(c) OVER around THEN 1 WHEN c < min(c) OVER around THEN -1
    END AS turn
    FROM ($clean_indicators)
    WINDOW w AS (PARTITION BY ticker ORDER BY i),
           around AS (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT bar_id, ticker, trading_date, if(turn = 1, 'bearish', 'bullish') AS direction, close_price,
       obv, lag(bar_id) OVER w AS previous_bar_id, confirmed_at
FROM marked WHERE turn IS NOT NULL
WINDOW w AS (PARTITION BY ticker, turn ORDER BY i)
QUALIFY turn * (c - lag(c) OVER w) > 0 AND turn * (obv - lag(obv) OVER w) < 0
