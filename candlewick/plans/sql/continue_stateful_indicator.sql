WITH fresh AS ($later_updates),
extended AS (SELECT * FROM price_bars UNION ALL SELECT * FROM fresh),
totals AS (
    SELECT bar_id, coalesce(sum(volume) OVER (PARTITION BY ticker ORDER BY bar_id), 0) AS total
    FROM extended
)
SELECT stops.*, try_cast(total AS BIGINT) AS total_volume
FROM (WITH price_bars AS (SELECT * FROM extended) SELECT * FROM ($custom_stateful_indicator)) stops
JOIN totals USING (bar_id)
SEMI JOIN fresh USING (bar_id)
