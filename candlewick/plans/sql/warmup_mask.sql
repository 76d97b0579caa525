WITH series AS ($delivered_series),
banded AS (
    SELECT *, CASE WHEN count(c) OVER w3 = 3
                   THEN avg(c) OVER w3 + 5 * list_stddev_pop(list(c) OVER w3) END AS band
    FROM ($bar_terms)
    WINDOW w3 AS (PARTITION BY ticker ORDER BY i ROWS 2 PRECEDING)
)
SELECT bar_id, ticker, trading_date, CASE WHEN i >= 30 THEN ease END AS eom_30,
       CASE WHEN i >= 5 THEN band END AS band_int, band AS band_float,
       CASE WHEN v IS NOT NULL THEN sum(flow) OVER (PARTITION BY ticker ORDER BY i) END AS adi
FROM banded
