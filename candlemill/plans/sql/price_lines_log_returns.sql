SELECT file_name, ticker, trade_date, close_price, log2(close_price) AS log_close,
    log_close - lag(log_close) OVER (PARTITION BY file_name, ticker ORDER BY trade_date) AS log_diff
FROM (
    SELECT * FROM {{usable_price_lines}} WHERE close_price > 0
    QUALIFY row_number() OVER (PARTITION BY file_name, ticker, trade_date ORDER BY line_id) = 1
)
QUALIFY log_diff IS NOT NULL
