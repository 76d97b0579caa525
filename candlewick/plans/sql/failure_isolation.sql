SELECT bar_id, ticker, trading_date, roc_12d,
       CASE WHEN sound THEN c - lag(c) OVER (PARTITION BY ticker ORDER BY i) END AS close_change,
       CASE WHEN sound THEN ln(c) END AS log_close, NULL::DOUBLE AS turnover_rsi, obv
FROM (SELECT *, min(c) OVER (PARTITION BY ticker) > 0 AS sound FROM ($delivered_indicators))
