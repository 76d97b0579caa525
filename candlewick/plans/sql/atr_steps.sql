-- ATR over atr_input (series_key, i, tr, n), one row after the other.
WITH RECURSIVE steps AS (
    SELECT series_key, n::BIGINT AS i, n, avg(tr) AS atr
    FROM atr_input WHERE i <= n GROUP BY series_key, n HAVING count(*) = n
    UNION ALL
    SELECT r.series_key, r.i, r.n, ((r.n - 1) * s.atr + r.tr) / r.n
    FROM steps s JOIN atr_input r ON r.series_key = s.series_key AND r.n = s.n AND r.i = s.i + 1
)
SELECT * FROM steps
