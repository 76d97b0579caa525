SELECT * EXCLUDE (is_stored), CASE
    WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER bar THEN 'updated' ELSE 'inserted'
END AS outcome
FROM (SELECT *, true AS is_stored FROM price_bars UNION ALL SELECT *, false FROM bar_updates)
WHERE ticker IS NOT NULL AND trading_date IS NOT NULL
WINDOW bar AS (PARTITION BY ticker, trading_date)
QUALIFY row_number() OVER (bar ORDER BY bar_id DESC, is_stored DESC) = 1
