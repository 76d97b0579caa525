WITH series AS ($delivered_series),
terms AS MATERIALIZED ($bar_terms),
rsi_input AS MATERIALIZED (
    SELECT series_key, i, CASE WHEN isfinite(open_price) THEN open_price END AS x, 5 AS n FROM terms
),
macd_input AS MATERIALIZED (
    SELECT series_key, i, c AS x, 5 AS fast, 35 AS slow, 5 AS signal FROM terms
),
framed AS (
    SELECT *, CASE WHEN count(c) OVER w10 = 10 THEN avg(c) OVER w10 END AS middle,
           list_stddev_pop(list(c) OVER w10) AS deviation,
           CASE WHEN count(h + l) OVER w5 = 5
                THEN 100 * (c - min(l) OVER w5) / nullif(max(h) OVER w5 - min(l) OVER w5, 0)
           END AS k
    FROM terms
    WINDOW w AS (PARTITION BY ticker ORDER BY i),
           w5 AS (w ROWS 4 PRECEDING), w10 AS (w ROWS 9 PRECEDING)
)
SELECT bar_id, ticker, trading_date, rsi AS rsi_open_5, line - signal_line AS macd_hist_5_35_5,
       middle + 1.5 * deviation AS band_high_10, middle - 1.5 * deviation AS band_low_10,
       CASE WHEN count(k) OVER w4 = 4 THEN avg(k) OVER w4 END AS stoch_d_5_4
FROM framed JOIN ($rsi_steps) USING (series_key, i) JOIN ($macd_steps) USING (series_key, i)
WINDOW w4 AS (PARTITION BY ticker ORDER BY i ROWS 3 PRECEDING)
