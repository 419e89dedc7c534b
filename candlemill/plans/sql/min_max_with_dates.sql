SELECT file_name, ticker,
    max(close_price) AS max_close,
    first(trade_date ORDER BY close_price DESC, trade_date) FILTER (close_price IS NOT NULL) AS max_date,
    min(close_price) AS min_close,
    first(trade_date ORDER BY close_price, trade_date) FILTER (close_price IS NOT NULL) AS min_date
FROM {{usable_price_lines}} GROUP BY file_name, ticker
