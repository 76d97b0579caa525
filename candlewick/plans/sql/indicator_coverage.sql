WITH readings AS (
    SELECT * FROM (SELECT ticker, i, $indicator_names FROM ($delivered_indicators))
    UNPIVOT INCLUDE NULLS (reading FOR indicator_name IN ($indicator_names))
),
counted AS (
    SELECT *, count(reading) OVER (PARTITION BY ticker, indicator_name ORDER BY i) AS seen
    FROM readings
),
runs AS (
    SELECT ticker, indicator_name, seen, count(*) AS length, min(i) AS start,
           if(seen > 0, count(*) - 1, 0) AS holes
    FROM counted GROUP BY ticker, indicator_name, seen
)
SELECT ticker, indicator_name, sum(length)::BIGINT AS row_count, max(seen) AS value_count,
       min(start) FILTER (seen > 0) AS first_value_row, sum(holes)::BIGINT AS later_nulls,
       max(holes) AS longest_null_run
FROM runs GROUP BY ticker, indicator_name
