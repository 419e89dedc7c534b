SELECT ticker, count(*) AS issue_files, (row_number() OVER (ORDER BY count(*) DESC, ticker))::INT AS ticker_rank
FROM {{file_ticker_mismatches}} GROUP BY ticker QUALIFY ticker_rank <= 10
