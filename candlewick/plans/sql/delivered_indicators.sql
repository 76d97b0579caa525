WITH series AS ($delivered_series)
SELECT * FROM ($all_indicators)
