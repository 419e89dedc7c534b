SELECT s.sector, instrument_rows, count(DISTINCT ticker) AS traded_tickers, count(ticker) AS bar_count,
    avg(volume) AS avg_daily_volume
FROM (SELECT DISTINCT sector, symbol, count(*) OVER (PARTITION BY sector) AS instrument_rows FROM instruments) s
LEFT JOIN {{clean_bars}} ON ticker = symbol AND year(trade_date) = 2024 GROUP BY ALL
