-- The six features that models read, with what the next five clean bars brought.
SELECT bar_id, ticker, trading_date,
       list_transform(raw, lambda x: least(greatest(x, -1), 1)) AS pattern,
       went_up, actual_range, known_at
FROM (
    SELECT *,
           [rsi_14d / 100, stochk_14d / 100, roc_12d / 100, cmf_20d, bbw_20d / 100, atr_14d / c]
               AS raw,
           (lead(c, 5) OVER w > c)::INT AS went_up, lead(trading_date, 5) OVER w AS known_at,
           CASE WHEN known_at IS NOT NULL THEN avg(100 * (h - l) / c) OVER (
               w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING
           ) END AS actual_range
    FROM ($clean_indicators) WINDOW w AS (PARTITION BY ticker ORDER BY i)
)
WHERE list_count(raw) = 6
