SELECT ticker, trade_date, open_price, low_price, high_price, close_price FROM {{clean_bars}}
WHERE trade_date >= DATE '2000-01-01'
    AND (ticker IN (SELECT symbol FROM watch_lists) OR (SELECT count(symbol) FROM watch_lists) = 0)
ORDER BY trade_date DESC, ticker LIMIT 50000
