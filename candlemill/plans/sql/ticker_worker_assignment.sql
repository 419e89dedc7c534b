SELECT ticker, row_number() OVER (ORDER BY ticker) - 1 AS fetch_order, (fetch_order % 6 + 1)::INT AS worker_no
FROM (SELECT DISTINCT ticker FROM master_tickers WHERE ticker IS NOT NULL)
