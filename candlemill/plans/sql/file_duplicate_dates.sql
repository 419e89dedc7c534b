SELECT file_path, ticker, count(*) AS duplicate_rows, list_sort(list(DISTINCT day)) AS duplicate_days
FROM (SELECT * FROM {{file_lines}} QUALIFY count(bar_time) OVER (PARTITION BY file_path, bar_time) > 1)
GROUP BY file_path, ticker
