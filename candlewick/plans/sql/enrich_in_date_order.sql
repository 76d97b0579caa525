WITH series AS (
    SELECT *, ticker AS series_key,
           row_number() OVER (PARTITION BY ticker ORDER BY trading_date, bar_id) AS i
    FROM price_bars WHERE ticker IS NOT NULL AND trading_date IS NOT NULL
)
SELECT bar_id, bars.ticker, bars.trading_date, $indicator_names
FROM price_bars bars LEFT JOIN ($all_indicators) USING (bar_id)
WHERE bars.ticker IS NOT NULL
