WITH series AS ($delivered_series)
SELECT bar_id, ticker, trading_date,
       CASE WHEN i >= 20 THEN max(h) OVER w END AS channel_high,
       CASE WHEN i >= 20 THEN min(l) OVER w END AS channel_low,
       CASE WHEN channel_high IS NOT NULL
            THEN list_position(list_reverse(list(h) OVER w), channel_high) - 1
       END AS bars_since_high
FROM ($bar_terms)
WINDOW w AS (PARTITION BY ticker ORDER BY i ROWS 19 PRECEDING)
