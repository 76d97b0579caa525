WITH marked AS (
    SELECT *, CASE WHEN c - bbh_20d > 1e-6 THEN 'up'
                   WHEN bbl_20d - c > 1e-6 THEN 'down' END AS direction,
           count(bbw_20d) OVER w = 120 AND bbw_20d - min(bbw_20d) OVER w <= 1e-6 AS squeezed
    FROM ($clean_indicators)
    WINDOW w AS (PARTITION BY ticker ORDER BY i ROWS 119 PRECEDING)
)
SELECT bar_id, ticker, trading_date, direction, close_price,
       max(trading_date) FILTER (squeezed) OVER recent AS squeeze_date,
       arg_max(bbw_20d, i) FILTER (squeezed) OVER recent AS squeeze_width
FROM marked
WINDOW w AS (PARTITION BY ticker ORDER BY i),
       recent AS (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY direction <> coalesce(lag(direction) OVER w, '') AND squeeze_date IS NOT NULL
