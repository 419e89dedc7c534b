SELECT ticker, trade_date, bar_id, open_price, close_price FROM daily_bars
WHERE NOT isnan(open_price) AND NOT isnan(close_price)
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id) = 1
