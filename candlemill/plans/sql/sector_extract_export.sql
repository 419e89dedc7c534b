SELECT trade_date, ticker, open_price, low_price, high_price, close_price, volume FROM {{clean_bars}}
WHERE year(trade_date) = 2024 AND ticker IN (SELECT symbol FROM instruments WHERE sector = 'Technology')
