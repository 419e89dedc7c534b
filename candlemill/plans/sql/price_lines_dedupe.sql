SELECT file_name, ticker, trade_date, line_id, open_price, close_price FROM {{usable_price_lines}}
QUALIFY row_number() OVER (PARTITION BY file_name, ticker, trade_date ORDER BY line_id) = 1
