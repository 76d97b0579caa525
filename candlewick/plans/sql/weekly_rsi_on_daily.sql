WITH days AS MATERIALIZED (
    SELECT ticker, trade_day, close_price, rsi_14d, date_trunc('week', trade_day)::DATE AS monday
    FROM ($daily_indicators)
),
rsi_input AS MATERIALIZED (
    SELECT ticker AS series_key, monday AS week_start, arg_max(close_price, trade_day) AS x,
           14 AS n, row_number() OVER (PARTITION BY ticker ORDER BY monday) AS i
    FROM days GROUP BY ticker, monday
),
weeks AS (SELECT * FROM rsi_input JOIN ($rsi_steps) USING (series_key, i, n))
SELECT ticker, trade_day, rsi_14d AS daily_rsi, week_start, rsi AS weekly_rsi
FROM days ASOF LEFT JOIN weeks ON ticker = series_key AND monday > week_start
