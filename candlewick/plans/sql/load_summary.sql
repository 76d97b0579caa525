SELECT 'price_bars' AS dataset_name, count(*) AS row_count, min(trading_date) AS first_date,
       max(trading_date) AS last_date, count(DISTINCT ticker) AS ticker_count, 17 AS feature_count
FROM price_bars WHERE ticker IS NOT NULL
UNION ALL
SELECT 'index_bars', count(*), min(trading_date), max(trading_date), NULL, 17 FROM index_bars
UNION ALL
SELECT 'fund_prices', count(*), min(trading_date), max(trading_date), count(DISTINCT ticker), 17
FROM fund_prices WHERE ticker IS NOT NULL
