SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
    sma_20, ema_20, sector
FROM {{silver_moving_averages}}
UNION SELECT * FROM {{archive_records}}
