SELECT ticker, trade_date, volume, close_price,
    (row_number() OVER (ORDER BY volume DESC, trade_date, ticker))::INT AS volume_rank
FROM {{clean_bars}} WHERE year(trade_date) = 2024 AND volume IS NOT NULL QUALIFY volume_rank <= 10
