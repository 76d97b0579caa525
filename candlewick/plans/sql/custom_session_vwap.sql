WITH sessions AS (
    SELECT bar_id, sum(volume) OVER w AS traded,
           sum(volume * ((high_price + low_price + close_price) / 3)) OVER w AS turnover
    FROM price_bars
    WHERE trading_date IS NOT NULL AND exchange_code IS NOT NULL AND volume IS NOT NULL
      AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
    WINDOW w AS (PARTITION BY ticker, trading_date::DATE, exchange_code ORDER BY bar_id)
)
SELECT bar_id, ticker, trading_date, try_cast(traded AS BIGINT) AS session_volume,
       turnover / nullif(traded, 0) AS session_vwap
FROM price_bars LEFT JOIN sessions USING (bar_id)
WHERE ticker IS NOT NULL
