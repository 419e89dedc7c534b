SELECT sector, count(DISTINCT ticker) AS unique_tickers, count(*) AS total_records
FROM {{silver_union_view}} GROUP BY sector
