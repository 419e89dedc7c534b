SELECT file_path, ticker, count(*) AS year_rows,
    count(*) FILTER (
        numbers['Open'] = numbers['High'] AND numbers['High'] = numbers['Low'] AND numbers['Low'] = numbers['Close']
    ) AS flat_rows,
    100 * flat_rows / year_rows AS flat_pct, flat_pct > 90 AS is_flagged
FROM {{file_lines}}
WHERE list_has_all(header, ['Date', 'Open', 'High', 'Low', 'Close']) AND year(day) = 2025
GROUP BY file_path, ticker
