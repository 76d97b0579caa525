WITH grid AS (
    SELECT n::INT AS n, unnest([20, 25, 30, 35]) AS threshold FROM range(5, 31) sizes (n)
),
rsi_input AS MATERIALIZED (
    SELECT series_key, i, close_price AS x, unnest(range(5, 31)) AS n,
           100 * (lead(close_price, 5) OVER (PARTITION BY ticker ORDER BY i) / x - 1) AS outcome
    FROM ($daily_closes)
),
moves AS (
    SELECT n, outcome, round(rsi, 6) AS today,
           lag(round(rsi, 6)) OVER (PARTITION BY series_key, n ORDER BY i) AS yesterday
    FROM rsi_input JOIN ($rsi_steps) USING (series_key, i, n)
)
SELECT grid.n AS window_rows, threshold, count(outcome) AS signal_count,
       avg(outcome) AS mean_return, avg((outcome > 0)::INT) AS hit_rate
FROM grid LEFT JOIN moves ON grid.n = moves.n AND today < threshold AND yesterday >= threshold
GROUP BY ALL
