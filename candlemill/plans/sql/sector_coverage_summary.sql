SELECT sector, count(DISTINCT row_no) AS instrument_rows, count(DISTINCT symbol) AS unique_tickers, count(*) AS total_rows,
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    CASE WHEN total_rows >= 1000000 THEN printf('%.1fM', (total_rows + 50000) // 100000 / 10)
        WHEN total_rows >= 1000 THEN printf('%.1fK', (total_rows + 50) // 100 / 10)
        ELSE total_rows::VARCHAR END AS total_rows_label
FROM (SELECT *, row_number() OVER () AS row_no FROM instruments WHERE sector IS NOT NULL)
LEFT JOIN daily_bars ON ticker = symbol GROUP BY sector
