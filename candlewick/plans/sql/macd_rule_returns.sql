WITH days AS (
    SELECT ticker, i, c, coalesce(lag(macdh_12_26_9) OVER w > 1e-6, false) AS held,
           c / lag(c) OVER w AS growth
    FROM ($daily_indicators) WINDOW w AS (PARTITION BY ticker ORDER BY i)
),
equities AS (
    SELECT *, product(if(held, growth, 1)) OVER w AS equity, held AND NOT lag(held) OVER w AS enters
    FROM days WINDOW w AS (PARTITION BY ticker ORDER BY i)
)
SELECT ticker, count(*) AS day_count, count(*) FILTER (held) AS held_days,
       count(*) FILTER (enters) AS entry_count, arg_max(equity, i) AS rule_growth,
       arg_max(c, i) / arg_min(c, i) AS hold_growth, max(1 - equity / peak) AS max_drawdown
FROM (SELECT *, max(equity) OVER (PARTITION BY ticker ORDER BY i) AS peak FROM equities)
GROUP BY ticker
