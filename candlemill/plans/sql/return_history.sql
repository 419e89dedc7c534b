-- Every ticker's bars with returns and 20-bar averages.
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, change_pct AS daily_return_pct,
    100 * (close_price / first(close_price) OVER (PARTITION BY ticker ORDER BY n) - 1) AS cumulative_return_pct,
    avg(close_price) OVER (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING) AS sma_20, ema_20
FROM {{recursive_averages}}
