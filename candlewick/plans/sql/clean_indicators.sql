WITH series AS ($clean_series)
SELECT * FROM ($all_indicators)
