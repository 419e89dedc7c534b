SELECT ticker, trade_date, company_name, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
    CASE WHEN n >= 20 THEN avg(close_price) OVER last_20 END AS sma_20,
    ema_20,
    CASE WHEN n < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 - 100 / (1 + gain / loss) END AS rsi,
    CASE WHEN n >= 26 THEN ema_12 - ema_26 END AS macd,
    CASE WHEN n >= 34 THEN signal END AS macd_signal,
    macd - macd_signal AS macd_histogram,
    sma_20 + 2 * stddev_pop(close_price) OVER last_20 AS bb_upper,
    sma_20 - 2 * stddev_pop(close_price) OVER last_20 AS bb_lower,
    CASE WHEN count(volume) OVER last_20 = 20 THEN avg(volume) OVER last_20 END AS volume_sma_20,
    close_price / previous_close - 1 AS price_change,
    close_price / lag(close_price, 20) OVER (PARTITION BY ticker ORDER BY n) - 1 AS price_change_20d,
    (isodow(trade_date) - 1)::INT AS day_of_week, month(trade_date)::INT AS bar_month, year(trade_date)::INT AS bar_year,
    day(trade_date + 1) = 1 AS is_month_end
FROM {{recursive_averages}} LEFT JOIN {{ticker_details}} USING (ticker)
WINDOW last_20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING)
