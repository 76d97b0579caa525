SELECT unnest([1, 2]) AS attempt, unnest(['written', 'refused']) AS outcome, count(*) AS row_count,
       count(DISTINCT ticker) AS ticker_count, max(bar_id) AS max_bar_id, avg(rsi_14d) AS mean_rsi
FROM ($delivered_indicators)
