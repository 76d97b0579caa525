WITH days AS (
    SELECT DISTINCT ticker, exchange_code, trading_date::DATE AS trade_day FROM price_bars
    WHERE ticker IS NOT NULL AND exchange_code IS NOT NULL AND trading_date IS NOT NULL
),
steps AS (
    SELECT *,
           lead(trade_day) OVER (PARTITION BY ticker, exchange_code ORDER BY trade_day) AS next_day
    FROM days
)
SELECT ticker, s.exchange_code, min(o.trade_day) AS first_missing, max(o.trade_day) AS last_missing,
       count(*) AS missing_days
FROM steps s JOIN (SELECT DISTINCT exchange_code, trade_day FROM days) o
  ON o.exchange_code = s.exchange_code AND o.trade_day > s.trade_day AND o.trade_day < next_day
GROUP BY ticker, s.exchange_code, s.trade_day
