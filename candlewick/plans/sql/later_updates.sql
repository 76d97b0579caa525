-- Each update once, if it comes after all its ticker's price bars.
SELECT DISTINCT updates.* FROM bar_updates updates
LEFT JOIN (SELECT ticker, max(bar_id) AS last_id FROM price_bars GROUP BY ticker) USING (ticker)
WHERE last_id IS NULL OR bar_id > last_id
