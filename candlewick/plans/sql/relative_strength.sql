WITH quotes AS (
    SELECT trading_date::DATE AS trade_day,
           last(close_price ORDER BY trading_date, bar_id) AS index_close
    FROM index_bars WHERE trading_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
    GROUP BY 1
),
rsi_input AS MATERIALIZED (
    SELECT series_key, trade_day, index_close, 10000 * close_price / index_close AS x, 14 AS n,
           row_number() OVER (PARTITION BY series_key ORDER BY trade_day) AS i
    FROM ($daily_closes) ASOF JOIN quotes USING (trade_day)
)
SELECT series_key AS ticker, trade_day, index_close, x AS strength,
       100 * (x / lag(x, 12) OVER (PARTITION BY series_key ORDER BY i) - 1) AS strength_roc,
       rsi AS strength_rsi
FROM rsi_input JOIN ($rsi_steps) USING (series_key, i)
