SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume,
    100 * (close_price / first(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1) AS cumulative_return_pct
FROM {{clean_coin_bars}} WHERE year(trade_date) = 2024
