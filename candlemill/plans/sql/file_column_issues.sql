SELECT * FROM (
    SELECT file_path, ticker, len(header)::INT AS column_count,
        [name FOR name IN expected IF NOT list_contains(header, name)] AS missing_columns,
        [name FOR name IN header IF NOT list_contains(expected, name) AND name <> 'Ticker'] AS extra_columns,
        header AS all_columns
    FROM (
        SELECT *, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Dividends', 'Stock Splits'] AS expected
        FROM {{data_files}} WHERE readable
    )
)
WHERE len(missing_columns) > 0 OR len(extra_columns) > 0 OR column_count <> 9
