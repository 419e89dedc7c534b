SELECT ticker, list_sort(list(DISTINCT kind)) AS issues, count(DISTINCT file_path) AS file_count, count(*) AS issue_count
FROM (
    SELECT file_path, ticker, 'columns' AS kind FROM {{file_column_issues}}
    UNION ALL SELECT file_path, ticker, 'date_range' FROM {{missing_business_days}}
    UNION ALL SELECT file_path, ticker, 'duplicate_dates' FROM {{file_duplicate_dates}}
    UNION ALL SELECT file_path, ticker, 'missing_values' FROM {{file_missing_values}}
    UNION ALL SELECT file_path, ticker, 'price_rules' FROM {{file_price_rule_breaks}}
    UNION ALL SELECT file_path, ticker, 'ticker' FROM {{file_ticker_mismatches}}
)
GROUP BY ticker
