WITH series AS (
    SELECT *, ticker AS series_key, row_number() OVER (PARTITION BY ticker ORDER BY week_start) AS i
    FROM (
        SELECT ticker, date_trunc('week', trading_date)::DATE AS week_start,
               first(CASE WHEN isfinite(open_price) THEN open_price END ORDER BY i) AS open_price,
               max(high_price) AS high_price, min(low_price) AS low_price,
               last(close_price ORDER BY i) AS close_price, sum(volume)::BIGINT AS volume,
               count(*) AS bar_count
        FROM ($clean_series) GROUP BY ALL
    )
)
SELECT ticker, week_start, open_price, high_price, low_price, close_price, volume, bar_count,
       $indicator_names
FROM ($all_indicators)
