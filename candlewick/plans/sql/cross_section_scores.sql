SELECT ticker, trade_day, count(*) OVER peers AS ticker_count,
       (rank() OVER (peers ORDER BY strength) - 1 + count(*) OVER ties / 2) / ticker_count
           AS rsi_percentile,
       CASE WHEN min(change) OVER peers < max(change) OVER peers
            THEN (change - avg(change) OVER peers) / stddev_pop(change) OVER peers END AS roc_zscore
FROM (
    SELECT ticker, trade_day, round(rsi_14d, 6) AS strength, round(roc_12d, 6) AS change
    FROM ($daily_indicators) WHERE rsi_14d IS NOT NULL AND roc_12d IS NOT NULL
)
WINDOW peers AS (PARTITION BY trade_day), ties AS (PARTITION BY trade_day, strength)
