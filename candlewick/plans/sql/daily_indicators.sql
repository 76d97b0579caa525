WITH series AS ($daily_closes)
SELECT * FROM ($all_indicators)
