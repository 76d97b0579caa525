-- Each ticker's price bars in order of delivery.
SELECT *, ticker AS series_key, row_number() OVER (PARTITION BY ticker ORDER BY bar_id) AS i
FROM price_bars WHERE ticker IS NOT NULL
