SELECT ticker, count(*) AS bar_count, avg(close_price) AS avg_close, avg(volume) AS avg_volume, max(volume) AS max_volume,
    first(trade_date ORDER BY volume DESC, trade_date) FILTER (volume IS NOT NULL) AS max_volume_date
FROM {{clean_coin_bars}} WHERE year(trade_date) = 2024 GROUP BY ticker
