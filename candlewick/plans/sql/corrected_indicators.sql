-- Clean bars with indicators, over the price bars and the updates that they have not had yet.
WITH merged AS (
    SELECT * FROM price_bars UNION ALL SELECT * FROM bar_updates ANTI JOIN price_bars USING (bar_id)
)
SELECT * FROM (WITH price_bars AS (SELECT * FROM merged) SELECT * FROM ($clean_indicators))
