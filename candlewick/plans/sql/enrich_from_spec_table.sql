WITH series AS ($delivered_series),
terms AS MATERIALIZED ($bar_terms),
specs AS (
    SELECT *, NOT coalesce(
        kind IN ('rsi', 'roc', 'williams_r', 'cmf', 'vwap', 'atr', 'eom') AND window_rows >= 1,
        false
    ) AS failed, if(failed, 1, window_rows) AS n
    FROM indicator_specs
),
rsi_input AS MATERIALIZED (
    SELECT DISTINCT series_key, i, c AS x, n FROM terms, specs WHERE kind = 'rsi'
),
atr_input AS MATERIALIZED (
    SELECT DISTINCT series_key, i, tr, n FROM terms, specs WHERE kind = 'atr'
),
readings AS (
    SELECT spec_id, ticker, output_name, failed, i, CASE
        WHEN failed OR i < n THEN NULL
        WHEN kind = 'rsi' THEN rsi
        WHEN kind = 'atr' THEN atr
        WHEN kind = 'eom' THEN ease
        WHEN kind = 'roc' THEN 100 * (c - lag(c, n) OVER w) / nullif(lag(c, n) OVER w, 0)
        WHEN kind = 'cmf' AND count(v) OVER wn = n
            THEN sum(flow) OVER wn / nullif(sum(v) OVER wn, 0)
        WHEN kind = 'vwap' AND count(turnover) OVER wn = n
            THEN sum(turnover) OVER wn / nullif(sum(v) OVER wn, 0)
        WHEN kind = 'williams_r' AND count(h + l) OVER wn = n
            THEN -100 * (max(h) OVER wn - c) / nullif(max(h) OVER wn - min(l) OVER wn, 0)
    END AS reading
    FROM (SELECT * FROM terms, specs)
    LEFT JOIN ($rsi_steps) USING (series_key, i, n)
    LEFT JOIN ($atr_steps) USING (series_key, i, n)
    WINDOW w AS (PARTITION BY spec_id, ticker ORDER BY i), wn AS (w ROWS n - 1 PRECEDING)
)
SELECT spec_id, ticker, output_name, failed, count(reading) AS value_count,
       avg(reading) AS mean_value, last(reading ORDER BY i) AS final_value
FROM readings GROUP BY ALL
