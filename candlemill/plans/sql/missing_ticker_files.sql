SELECT ticker FROM master_tickers WHERE ticker IS NOT NULL EXCEPT SELECT ticker FROM {{data_files}}
