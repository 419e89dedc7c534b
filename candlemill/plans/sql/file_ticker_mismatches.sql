WITH mismatches AS (
    SELECT file_path, count(*) FILTER (texts['Ticker'] <> ticker) AS mismatched_rows,
        list_sort(list(DISTINCT texts['Ticker'])) AS found_tickers
    FROM {{file_lines}} GROUP BY file_path HAVING mismatched_rows > 0
)
SELECT file_path, ticker,
    CASE WHEN NOT readable THEN 'unreadable' WHEN NOT list_contains(header, 'Ticker') THEN 'no_ticker_column'
        WHEN mismatched_rows > 0 THEN 'mismatch' END AS issue,
    CASE WHEN readable THEN len(lines) END AS row_count, mismatched_rows, found_tickers
FROM {{data_files}} LEFT JOIN mismatches USING (file_path)
WHERE issue IS NOT NULL
