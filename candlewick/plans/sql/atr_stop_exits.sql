WITH bars AS MATERIALIZED (SELECT * FROM ($clean_indicators)),
entries AS MATERIALIZED (
    SELECT bars.* FROM bars JOIN ($macd_crossovers) USING (bar_id) WHERE direction = 'bullish'
),
stopped AS (
    SELECT e.bar_id, b.bar_id AS exit_bar_id, b.trading_date AS exit_date, b.i - e.i AS bars_held,
           100 * (b.c / e.c - 1) AS return_pct
    FROM entries e JOIN bars b ON b.ticker = e.ticker AND b.i >= e.i
    QUALIFY max(b.c - 3 * b.atr_14d) OVER (
        PARTITION BY e.bar_id ORDER BY b.i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - b.c > 1e-6
),
exits AS (SELECT * FROM stopped QUALIFY bars_held = min(bars_held) OVER (PARTITION BY bar_id))
SELECT bar_id AS entry_bar_id, ticker, trading_date AS entry_date, exit_bar_id, exit_date,
       bars_held, return_pct
FROM entries LEFT JOIN exits USING (bar_id)
