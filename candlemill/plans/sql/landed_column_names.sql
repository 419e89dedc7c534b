SELECT column_name, count(DISTINCT file_path) AS file_count,
    column_name IN ('Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Dividends', 'Stock Splits', 'Ticker') AS is_expected
FROM (SELECT file_path, unnest(header) AS column_name FROM {{data_files}} WHERE readable)
GROUP BY column_name
