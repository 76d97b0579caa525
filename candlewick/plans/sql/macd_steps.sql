-- MACD over macd_input (series_key, i, x, fast, slow, signal), one row after the other.
WITH RECURSIVE steps AS (
    SELECT series_key, 0::BIGINT AS i, 0 AS seen, 0 AS gap, NULL::DOUBLE AS quick,
           NULL::DOUBLE AS steady, NULL::DOUBLE AS line, 0 AS lines, NULL::DOUBLE AS smooth, signal
    FROM macd_input WHERE i = 1
    UNION ALL
    SELECT series_key, i, seen_now, gap_now, quick_now, steady_now, line_now,
           lines + (line_now IS NOT NULL)::INT,
           coalesce((1 - 2 / (signal + 1)) * smooth + 2 / (signal + 1) * line_now, line_now), signal
    FROM (
        SELECT r.series_key, r.i, r.signal, s.lines, s.smooth,
               s.seen + (x IS NOT NULL)::INT AS seen_now,
               CASE WHEN x IS NULL THEN s.gap + 1 ELSE 0 END AS gap_now,
               2 / (fast + 1) AS a, pow(1 - a, s.gap + 1) AS wa,
               2 / (slow + 1) AS b, pow(1 - b, s.gap + 1) AS wb,
               coalesce((wa * s.quick + a * x) / (wa + a), s.quick, x) AS quick_now,
               coalesce((wb * s.steady + b * x) / (wb + b), s.steady, x) AS steady_now,
               CASE WHEN seen_now >= greatest(fast, slow)
                    THEN quick_now - steady_now END AS line_now
        FROM steps s JOIN macd_input r ON r.series_key = s.series_key AND r.i = s.i + 1
    )
)
SELECT series_key, i, line, CASE WHEN lines >= signal THEN smooth END AS signal_line
FROM steps WHERE i > 0
