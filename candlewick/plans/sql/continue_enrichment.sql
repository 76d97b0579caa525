WITH fresh AS ($later_updates),
series AS (
    SELECT *, ticker AS series_key, row_number() OVER (PARTITION BY ticker ORDER BY bar_id) AS i
    FROM (SELECT *, false AS is_new FROM price_bars UNION ALL SELECT *, true FROM fresh)
    WHERE ticker IS NOT NULL
)
SELECT bar_id, ticker, trading_date, $indicator_names
FROM ($all_indicators) WHERE is_new
