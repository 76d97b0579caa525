WITH features AS MATERIALIZED (SELECT bar_id, $indicator_names FROM ($clean_indicators)),
readings AS MATERIALIZED (
    SELECT * FROM features UNPIVOT (reading FOR indicator IN ($indicator_names))
),
indicators AS (
    SELECT unnest(listed) AS indicator, generate_subscripts(listed, 1) AS place
    FROM (SELECT regexp_extract_all('$indicator_names', '\w+') AS listed)
),
pairs AS (
    SELECT x.indicator AS indicator_a, y.indicator AS indicator_b, count(*) AS shared,
           CASE WHEN min(x.reading) < max(x.reading) AND min(y.reading) < max(y.reading)
                THEN corr(x.reading, y.reading) END AS correlation
    FROM readings x JOIN readings y USING (bar_id) GROUP BY 1, 2
)
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, coalesce(shared, 0) AS pair_count,
       correlation
FROM indicators a JOIN indicators b ON a.place < b.place
LEFT JOIN pairs ON pairs.indicator_a = a.indicator AND pairs.indicator_b = b.indicator
