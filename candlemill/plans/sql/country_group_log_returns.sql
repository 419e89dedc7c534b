-- The daily collection's result, given its scraped symbols as the table watch_lists.
WITH symbols AS (
    SELECT symbol, CASE WHEN country IN ('United States', 'United  States') THEN 'United States'
        WHEN country IN ('Brazil', 'Japan') THEN country ELSE 'Others' END AS country_group,
        coalesce(is_new, false) AS is_new
    FROM instruments FULL JOIN {{symbol_list_merge}} USING (symbol) GROUP BY ALL
), bars AS (
    SELECT bronze.ticker, left(texts['Date'], 10)::DATE AS trade_date, open_price, close_price
    FROM {{bar_files_to_bronze}} bronze JOIN {{file_lines}} USING (file_path, line_no)
    WHERE bronze.bar_time IS NOT NULL AND isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY bronze.ticker, trade_date ORDER BY file_path, line_no) = 1
), returns AS (
    SELECT *, log2(close_price) AS log_close,
        log_close - lag(log_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS log_diff
    FROM bars
)
SELECT country_group, ticker, trade_date, is_new, open_price, close_price, log_close, log_diff
FROM returns JOIN symbols ON symbol = ticker WHERE log_diff IS NOT NULL AND open_price IS NOT NULL
