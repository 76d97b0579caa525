WITH earnings AS (
    SELECT ticker, n, date_trunc('quarter', trade_day)::DATE AS quarter_start, if(
        lag(close_price) OVER w > lag(close_price, n + 1) OVER w,
        ln(close_price / lag(close_price) OVER w), 0
    ) AS earned
    FROM (SELECT *, unnest([5, 12, 20, 60]) AS n FROM ($daily_closes))
    WINDOW w AS (PARTITION BY ticker, n ORDER BY i)
),
scores AS (SELECT ticker, n, quarter_start, sum(earned) AS score FROM earnings GROUP BY ALL)
SELECT ticker, test.quarter_start, n AS best_window, train.score AS train_score,
       test.score AS test_score
FROM scores train JOIN scores test USING (ticker, n)
WHERE test.quarter_start = train.quarter_start + INTERVAL 3 MONTH
QUALIFY row_number() OVER (
    PARTITION BY ticker, test.quarter_start ORDER BY round(train.score, 9) DESC, n
) = 1
