SELECT column_names, file_count, round(100 * file_count / sum(file_count) OVER (), 2) AS percentage,
    list_has_all(column_names, expected) AND list_has_all(expected, column_names) AS matches_expected,
    list_sort([name FOR name IN expected IF NOT list_contains(column_names, name)]) AS missing_columns,
    [name FOR name IN column_names IF NOT list_contains(expected, name)] AS extra_columns
FROM (
    SELECT list_sort(header) AS column_names, count(*) AS file_count,
        ['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Dividends', 'Stock Splits', 'Ticker'] AS expected
    FROM {{data_files}} WHERE readable GROUP BY 1
)
