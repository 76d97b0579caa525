WITH rated AS MATERIALIZED (
    SELECT ticker, peer_group_id, trade_day, roc_12d AS x
    FROM ($daily_indicators) JOIN ($current_listings) USING (ticker) WHERE roc_12d IS NOT NULL
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, peer_group_id, count(*) AS common_days,
       corr(a.x, b.x) AS correlation
FROM rated a JOIN rated b USING (peer_group_id, trade_day)
WHERE a.ticker < b.ticker
GROUP BY 1, 2, 3
HAVING common_days >= 60 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND correlation >= 0.6
