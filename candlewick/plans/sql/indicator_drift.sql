WITH readings AS (
    SELECT indicator_name, month_start, round(reading, 6) AS reading
    FROM (
        SELECT if(trading_date >= DATE '2023-07-01', date_trunc('month', trading_date)::DATE, NULL)
                   AS month_start,
               COLUMNS(* EXCLUDE trading_date)::DOUBLE
        FROM (SELECT trading_date, $indicator_names FROM ($clean_indicators))
    ) UNPIVOT INCLUDE NULLS (reading FOR indicator_name IN ($indicator_names))
),
periods AS (SELECT DISTINCT indicator_name, month_start FROM readings WHERE month_start IS NOT NULL),
counted AS (
    SELECT p.*, count(reading) FILTER (r.month_start IS NULL) OVER w AS training_so_far,
           count(reading) FILTER (r.month_start IS NOT NULL) OVER w AS month_so_far
    FROM periods p JOIN readings r
        ON r.indicator_name = p.indicator_name AND coalesce(r.month_start = p.month_start, true)
    WINDOW w AS (PARTITION BY p.indicator_name, p.month_start ORDER BY reading)
),
sized AS (
    SELECT *, max(training_so_far) OVER w AS training_count, max(month_so_far) OVER w AS month_count
    FROM counted WINDOW w AS (PARTITION BY indicator_name, month_start)
)
SELECT indicator_name, month_start, training_count, month_count,
       max(abs(training_so_far / nullif(training_count, 0) - month_so_far / nullif(month_count, 0)))
           AS drift
FROM sized GROUP BY ALL
