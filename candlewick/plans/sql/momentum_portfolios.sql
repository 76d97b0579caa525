WITH month_ends AS (
    SELECT *, date_trunc('month', trading_date)::DATE AS month FROM ($split_adjusted_indicators)
    QUALIFY row_number() OVER (PARTITION BY ticker, month ORDER BY trading_date DESC) = 1
),
members AS (
    SELECT ticker, month, adj_close, (month + INTERVAL 1 MONTH)::DATE AS month_start,
           (5 * (row_number() OVER (PARTITION BY month ORDER BY round(roc_12d, 6), bar_id) - 1)
               // count(*) OVER (PARTITION BY month) + 1)::INT AS quintile
    FROM month_ends WHERE roc_12d IS NOT NULL
),
held AS (
    SELECT m.month_start, m.quintile, count(*) AS member_count,
           avg(coalesce(100 * (later.adj_close / m.adj_close - 1), 0)) AS return_pct,
           avg((earlier.ticker IS NULL)::INT) AS turnover
    FROM members m
    LEFT JOIN month_ends later ON later.ticker = m.ticker AND later.month = m.month_start
    LEFT JOIN members earlier
        ON earlier.ticker = m.ticker AND earlier.month_start = m.month AND earlier.quintile = m.quintile
    WHERE m.month_start IN (SELECT month FROM month_ends)
    GROUP BY ALL
)
SELECT *, product(1 + return_pct / 100) OVER (PARTITION BY quintile ORDER BY month_start) AS growth
FROM held
