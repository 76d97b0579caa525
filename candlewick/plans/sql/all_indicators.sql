-- The rows of series (series_key, i, prices, volume) with the seventeen default indicators.
WITH terms AS MATERIALIZED ($bar_terms),
rsi_input AS MATERIALIZED (SELECT series_key, i, c AS x, 14 AS n FROM terms),
macd_input AS MATERIALIZED (
    SELECT series_key, i, c AS x, 12 AS fast, 26 AS slow, 9 AS signal FROM terms
),
atr_input AS MATERIALIZED (SELECT series_key, i, tr, 14 AS n FROM terms),
framed AS (
    SELECT *,
           CASE WHEN count(h) OVER w14 = 14 THEN max(h) OVER w14 END AS highest,
           CASE WHEN count(l) OVER w14 = 14 THEN min(l) OVER w14 END AS lowest,
           CASE WHEN count(c) OVER w20 = 20 THEN avg(c) OVER w20 END AS middle,
           list_stddev_pop(list(c) OVER w20) AS deviation,
           CASE WHEN count(v) OVER w20 = 20
                THEN sum(flow) OVER w20 / nullif(sum(v) OVER w20, 0) END AS cmf_20d,
           CASE WHEN count(turnover) OVER w20 = 20
                THEN sum(turnover) OVER w20 / nullif(sum(v) OVER w20, 0) END AS vwap_20d,
           100 * (c - lag(c, 12) OVER w) / nullif(lag(c, 12) OVER w, 0) AS roc_12d,
           CASE WHEN v IS NOT NULL THEN cast_to_type(sum(signed) OVER w, v) END AS obv,
           CASE WHEN v IS NOT NULL THEN sum(flow) OVER w END AS adi,
           CASE WHEN i >= 14 THEN ease END AS eom_14d
    FROM terms
    WINDOW w AS (PARTITION BY series_key ORDER BY i),
           w14 AS (w ROWS 13 PRECEDING), w20 AS (w ROWS 19 PRECEDING)
),
placed AS (SELECT *, 100 * (c - lowest) / nullif(highest - lowest, 0) AS stochk_14d FROM framed)
SELECT placed.*, rsi AS rsi_14d,
       CASE WHEN count(stochk_14d) OVER w3 = 3 THEN avg(stochk_14d) OVER w3 END AS stochd_14d,
       -100 * (highest - c) / nullif(highest - lowest, 0) AS wr_14d,
       line AS macd_12_26, signal_line AS macds_9d, line - signal_line AS macdh_12_26_9,
       middle + 2 * deviation AS bbh_20d, middle - 2 * deviation AS bbl_20d,
       100 * (bbh_20d - bbl_20d) / nullif(middle, 0) AS bbw_20d, atr AS atr_14d
FROM placed
JOIN ($rsi_steps) USING (series_key, i)
JOIN ($macd_steps) USING (series_key, i)
LEFT JOIN ($atr_steps) USING (series_key, i)
WINDOW w3 AS (PARTITION BY series_key ORDER BY i ROWS 2 PRECEDING)
