SELECT trade_day,
       row_number() OVER (PARTITION BY trade_day ORDER BY round(roc_12d, 6) DESC, bar_id)::INT
           AS place,
       ticker, close_price, roc_12d
FROM ($daily_indicators) WHERE roc_12d IS NOT NULL
QUALIFY place <= 10
