rsi_14d, stochk_14d, stochd_14d, wr_14d, macd_12_26, macds_9d, macdh_12_26_9, roc_12d, obv,
cmf_20d, adi, eom_14d, vwap_20d, bbh_20d, bbl_20d, bbw_20d, atr_14d
