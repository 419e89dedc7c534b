SELECT ticker, (bar_time AT TIME ZONE 'UTC')::DATE AS trade_date, close_price, volume FROM archive_bars
UNION ALL SELECT ticker, trade_date, close_price, NULL FROM {{usable_price_lines}}
