WITH days AS (
    SELECT trade_day, rsi_14d, roc_12d, bbw_20d,
           round(100 * (lead(c, 5) OVER (PARTITION BY ticker ORDER BY i) / c - 1), 6) AS y
    FROM ($daily_indicators)
),
pairs AS (
    SELECT trade_day, indicator_name, round(reading, 6) AS x, y
    FROM days UNPIVOT (reading FOR indicator_name IN (rsi_14d, roc_12d, bbw_20d))
    WHERE y IS NOT NULL
),
ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY trade_day, indicator_name ORDER BY x),
           by_y AS (PARTITION BY trade_day, indicator_name ORDER BY y)
)
SELECT trade_day, indicator_name, count(*) AS ticker_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END
           AS rank_correlation
FROM ranked GROUP BY ALL HAVING ticker_count >= 3
