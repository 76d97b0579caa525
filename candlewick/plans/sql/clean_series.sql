-- The newest valid version of each price bar, in date order.
SELECT *, ticker AS series_key, row_number() OVER (PARTITION BY ticker ORDER BY trading_date) AS i
FROM (
    SELECT * FROM price_bars WHERE $is_valid_bar
    QUALIFY row_number() OVER (PARTITION BY ticker, trading_date ORDER BY bar_id DESC) = 1
)
