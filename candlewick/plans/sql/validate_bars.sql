SELECT bar_id, ticker, trading_date, coalesce(
    fault,
    if(bar_id = max(bar_id) OVER (PARTITION BY ticker, trading_date, fault), 'ok', 'superseded')
) AS verdict
FROM (
    SELECT *, CASE
        WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
        WHEN trading_date IS NULL THEN 'no_date'
        WHEN volume IS NULL OR (
            isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
        ) IS NOT TRUE THEN 'missing_value'
        WHEN NOT (0 < low_price AND close_price BETWEEN low_price AND high_price) THEN 'bad_price'
        WHEN volume < 0 THEN 'bad_volume'
    END AS fault
    FROM price_bars
)
