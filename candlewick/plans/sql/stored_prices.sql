-- Prices as a result table holds them: NaN has become null.
if(isnan(open_price), NULL, open_price) AS open_price,
if(isnan(high_price), NULL, high_price) AS high_price,
if(isnan(low_price), NULL, low_price) AS low_price,
if(isnan(close_price), NULL, close_price) AS close_price
