SELECT ticker, trade_date, previous_close, close_price, change_pct
FROM {{numbered_bars}} WHERE year(trade_date) = 2024 AND change_pct < 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(change_pct, 8), trade_date) = 1
