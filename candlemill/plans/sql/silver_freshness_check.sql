SELECT trade_date, count(*) AS record_count, count(*) - count(sector) AS null_sector_count,
    100 * null_sector_count / record_count AS null_sector_pct
FROM {{clean_bars}} LEFT JOIN {{ticker_details}} USING (ticker)
WHERE trade_date >= DATE '2025-03-25' GROUP BY trade_date
