SELECT ticker, min(trading_date) AS start_date, close_price, max(trading_date) AS end_date,
       count(*) AS bar_count
FROM (
    SELECT *, i - row_number() OVER (PARTITION BY ticker, close_price ORDER BY i) AS run
    FROM ($clean_series)
)
GROUP BY ticker, close_price, run HAVING bar_count >= 5
