SELECT bar_id, bars.ticker, bars.trading_date, $indicator_names
FROM ($clean_series) bars
LEFT JOIN (
    SELECT * FROM ($clean_indicators) WHERE trading_date::DATE BETWEEN '2023-07-01' AND '2023-09-30'
) USING (bar_id)
