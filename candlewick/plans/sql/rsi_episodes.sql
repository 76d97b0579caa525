WITH sided AS (
    SELECT *, $rsi_side AS side, i = max(i) OVER (PARTITION BY ticker) AS is_last
    FROM ($clean_indicators)
),
runs AS (
    SELECT *, i - row_number() OVER (PARTITION BY ticker, side ORDER BY i) AS run
    FROM sided WHERE side IS NOT NULL
)
SELECT ticker, min(trading_date) AS start_date, max(trading_date) AS end_date, side,
       count(*) AS bar_count, if(side = 'overbought', max(rsi_14d), min(rsi_14d)) AS extreme_rsi,
       100 * (arg_max(c, i) / arg_min(c, i) - 1) AS move_pct, bool_or(is_last) AS ongoing
FROM runs GROUP BY ticker, side, run
