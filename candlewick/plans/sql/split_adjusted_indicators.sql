WITH announced AS (
    SELECT * FROM stock_splits
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date ORDER BY split_id DESC) = 1
),
factored AS (
    SELECT *, coalesce((
        SELECT product(ratio) FROM announced
        WHERE ticker = bars.ticker AND ex_date > trading_date::DATE
          AND isfinite(ratio) AND ratio > 0
    ), 1) AS split_factor
    FROM ($clean_series) bars
),
series AS (
    SELECT * REPLACE (
        high_price / split_factor AS high_price, low_price / split_factor AS low_price,
        close_price / split_factor AS close_price, volume * split_factor AS volume
    )
    FROM factored
)
SELECT bar_id, ticker, trading_date, split_factor, close_price AS adj_close, volume AS adj_volume,
       rsi_14d, roc_12d, vwap_20d, atr_14d
FROM ($all_indicators)
