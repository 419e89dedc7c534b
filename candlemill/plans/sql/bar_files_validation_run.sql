SELECT
    (SELECT count(*) FROM {{data_files}}) AS total_files,
    (SELECT count(DISTINCT ticker) FROM {{data_files}}) AS total_tickers,
    (SELECT count(*) FROM {{file_ticker_mismatches}}) AS ticker_issue_files,
    (SELECT count(*) FROM {{file_column_issues}}) AS column_issue_files,
    count(*) AS date_range_files,
    (SELECT count(*) FROM {{file_price_rule_breaks}}) AS price_rule_files,
    (SELECT count(*) FROM {{file_duplicate_dates}}) AS duplicate_date_files,
    (SELECT count(*) FROM {{file_missing_values}}) AS missing_value_files,
    (SELECT count(*) FROM {{problem_tickers}}) AS problem_ticker_count,
    (SELECT count(*) FROM {{missing_ticker_files}}) AS missing_ticker_count,
    count(*) FILTER (missing_pattern = 'Start') AS start_files,
    count(*) FILTER (missing_pattern = 'End') AS end_files,
    count(*) FILTER (missing_pattern = 'Scattered') AS scattered_files,
    count(*) FILTER (missing_pattern = 'Complete') AS complete_files,
    avg(missing_jan) AS avg_missing_jan,
    avg(missing_feb) AS avg_missing_feb
FROM {{missing_business_days}}
