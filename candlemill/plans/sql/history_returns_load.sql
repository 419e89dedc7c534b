SELECT * FROM {{return_history}} SEMI JOIN master_tickers USING (ticker)
