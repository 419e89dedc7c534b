SELECT ticker, count(*) AS file_count
FROM {{data_files}}
GROUP BY ticker
HAVING bool_and(len(lines) > 0 AND file_path NOT IN (SELECT file_path FROM {{file_ticker_mismatches}}))
    AND bool_or(list_has_all(
        header, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Dividends', 'Stock Splits', 'Ticker']))
