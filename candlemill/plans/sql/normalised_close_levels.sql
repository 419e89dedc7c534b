SELECT line_id, file_name, ticker, trade_date, close_price,
    avg(close_price) OVER (PARTITION BY file_name) - avg(close_price) OVER (PARTITION BY file_name, ticker) + close_price
        AS normalised_close
FROM {{usable_price_lines}}
