SELECT ticker, ticker IN (SELECT ticker FROM {{data_files}}) AS has_file,
    row_number() OVER (ORDER BY ticker) - 1 AS fetch_order, (fetch_order % 6 + 1)::INT AS worker_no
FROM (SELECT ticker FROM master_tickers WHERE ticker IS NOT NULL EXCEPT SELECT ticker FROM {{good_tickers_list}})
