-- RSI over rsi_input (series_key, i, x, n), one row after the other.
WITH RECURSIVE steps AS (
    SELECT series_key, i, x, n, 0::DOUBLE AS up, 0::DOUBLE AS down FROM rsi_input WHERE i = 1
    UNION ALL
    SELECT r.series_key, r.i, r.x, r.n,
           ((r.n - 1) * s.up + coalesce(greatest(r.x - s.x, 0), 0)) / r.n,
           ((r.n - 1) * s.down + coalesce(greatest(s.x - r.x, 0), 0)) / r.n
    FROM steps s JOIN rsi_input r ON r.series_key = s.series_key AND r.n = s.n AND r.i = s.i + 1
)
SELECT series_key, i, n,
       CASE WHEN i < n THEN NULL WHEN down = 0 THEN 100 ELSE 100 - 100 / (1 + up / down) END AS rsi
FROM steps
