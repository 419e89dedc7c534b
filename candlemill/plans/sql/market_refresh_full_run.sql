WITH silver AS (
    SELECT DISTINCT ticker, (bar_time AT TIME ZONE 'UTC')::DATE AS trade_date FROM {{bar_files_to_bronze}}
    WHERE ticker IS NOT NULL AND bar_time IS NOT NULL AND close_price > 0
)
SELECT sector, count(DISTINCT ticker) AS unique_tickers, count(*) AS total_records
FROM (
    SELECT ticker, sector FROM silver LEFT JOIN {{ticker_details}} USING (ticker)
    UNION ALL SELECT ticker, sector FROM {{archive_records}}
)
GROUP BY sector
