-- Each ticker's last usable close of every day, in order.
SELECT *, ticker AS series_key, row_number() OVER (PARTITION BY ticker ORDER BY trade_day) AS i
FROM (
    SELECT *, trading_date::DATE AS trade_day FROM price_bars
    WHERE ticker <> '' AND trading_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_day ORDER BY trading_date DESC, bar_id DESC
    ) = 1
)
