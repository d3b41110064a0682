SELECT * FROM ${histograms} WHERE measure IN ('day', 'hour', 'minute', 'second')
