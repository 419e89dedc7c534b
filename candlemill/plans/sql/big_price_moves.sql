SELECT asset_class, ticker, trade_date,
    lag(close_price) OVER (PARTITION BY asset_class, ticker ORDER BY trade_date) AS previous_close,
    close_price, 100 * (close_price / previous_close - 1) AS change_pct
FROM (
    SELECT 'stock' AS asset_class, 5 AS threshold, ticker, trade_date, close_price FROM {{clean_bars}}
    UNION ALL SELECT 'crypto', 10, ticker, trade_date, close_price FROM {{clean_coin_bars}}
)
QUALIFY round(abs(change_pct), 8) > threshold
