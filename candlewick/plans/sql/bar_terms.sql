-- The rows of series (series_key, i, prices, volume) with the terms that indicators are made of.
SELECT *, coalesce(((c - l) - (h - c)) / nullif(h - l, 0), 0) * v AS flow,
       (h + l + c) / 3 * v AS turnover,
       greatest(h - l, abs(h - lag(c) OVER w), abs(l - lag(c) OVER w)) AS tr,
       ((h - lag(h) OVER w) + (l - lag(l) OVER w)) * (h - l) / nullif(2 * v, 0) * 1e8 AS ease,
       CASE WHEN c < lag(c) OVER w THEN -v ELSE v END AS signed
FROM (
    SELECT *, CASE WHEN isfinite(high_price) THEN high_price::DOUBLE END AS h,
           CASE WHEN isfinite(low_price) THEN low_price::DOUBLE END AS l,
           CASE WHEN isfinite(close_price) THEN close_price::DOUBLE END AS c,
           CASE WHEN isfinite(volume) THEN volume END AS v
    FROM series
)
WINDOW w AS (PARTITION BY series_key ORDER BY i)
