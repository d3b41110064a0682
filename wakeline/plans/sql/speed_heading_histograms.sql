SELECT * FROM ${histograms} WHERE measure IN ('v', 'd')
