WITH RECURSIVE usable AS MATERIALIZED (
    SELECT bar_id, ticker, high_price AS h, low_price AS l, row_number() OVER w AS i,
           max(high_price) OVER earlier AS recent_high, min(low_price) OVER earlier AS recent_low
    FROM price_bars WHERE ticker IS NOT NULL AND isfinite(high_price) AND isfinite(low_price)
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_id),
           earlier AS (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
),
steps AS (
    SELECT bar_id, ticker, i, 1 AS trend, l AS sar, h AS extreme, 2e-2 AS pace
    FROM usable WHERE i = 1
    UNION ALL
    SELECT bar_id, ticker, i, if(reverses, -trend, trend),
           CASE WHEN NOT reverses THEN moved WHEN rising THEN greatest(extreme, h)
                ELSE least(extreme, l) END,
           CASE WHEN reverses THEN if(rising, l, h) WHEN extends THEN if(rising, h, l)
                ELSE extreme END,
           CASE WHEN reverses THEN 2e-2 WHEN extends THEN least(pace + 2e-2, 2e-1) ELSE pace END
    FROM (
        SELECT r.*, trend, extreme, pace, trend = 1 AS rising, sar + pace * (extreme - sar) AS free,
               if(rising, least(free, recent_low), greatest(free, recent_high)) AS moved,
               if(rising, moved - l, h - moved) > 1e-9 AS reverses,
               if(rising, h > extreme, l < extreme) AS extends
        FROM steps s JOIN usable r ON r.ticker = s.ticker AND r.i = s.i + 1
    )
)
SELECT bar_id, bars.ticker, trading_date, sar, trend
FROM price_bars bars LEFT JOIN steps USING (bar_id)
WHERE bars.ticker IS NOT NULL
