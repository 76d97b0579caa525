WITH series AS (
    SELECT *, contract_id AS series_key,
           row_number() OVER (PARTITION BY contract_id ORDER BY bar_id) AS i
    FROM contract_bars WHERE contract_id IS NOT NULL
)
SELECT bar_id, contract_id, ticker, trading_date, open_price, high_price, low_price, close_price,
       volume, settlement, flags, feed_checksum, $indicator_names
FROM ($all_indicators)
