SELECT trade_id, trades.ticker, traded_at, price, bar_id, rsi_14d, vwap_20d, atr_14d,
       100 * (price / vwap_20d - 1) AS vwap_gap_pct
FROM ($valid_trades) trades ASOF LEFT JOIN ($clean_indicators) bars
  ON trades.ticker = bars.ticker AND traded_at::DATE::TIMESTAMP > trading_date
