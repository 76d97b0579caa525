WITH enriched AS MATERIALIZED ($delivered_indicators),
macd_input AS MATERIALIZED (
    SELECT series_key, i, obv::DOUBLE AS x, 12 AS fast, 26 AS slow, 9 AS signal FROM enriched
)
SELECT bar_id, ticker, trading_date, vwap_20d AS close_price, rsi_14d,
       100 * (rsi_14d / nullif(lag(rsi_14d, 12) OVER w, 0) - 1) AS rsi_roc_12,
       obv, line AS obv_macd,
       100 * (vwap_20d / nullif(lag(vwap_20d, 12) OVER w, 0) - 1) AS vwap_roc_12
FROM enriched JOIN ($macd_steps) USING (series_key, i)
WINDOW w AS (PARTITION BY ticker ORDER BY i)
