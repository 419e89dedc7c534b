SELECT file_path, line_no::INT AS line_no, ticker || '.csv' AS source_file, nullif(texts['Ticker'], '') AS ticker,
    bar_time, numbers['Open'] AS open_price, numbers['High'] AS high_price, numbers['Low'] AS low_price,
    numbers['Close'] AS close_price, TRY_CAST(trunc(numbers['Volume']) AS BIGINT) AS volume,
    coalesce(numbers['Dividends'], 0) AS dividends, coalesce(numbers['Stock Splits'], 0) AS stock_splits,
    coalesce(numbers['Capital Gains'], 0) AS capital_gains
FROM {{file_lines}}
WHERE file_path IN (SELECT file_path FROM {{bar_files_load_report}} WHERE accepted)
