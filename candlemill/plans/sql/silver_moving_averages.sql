WITH averages AS (
    SELECT ticker, n,
        any_value(value) FILTER (pass_no = 0 AND period = 20) AS sma_20,
        any_value(value) FILTER (pass_no = 0 AND period = 50) AS sma_50,
        any_value(value) FILTER (pass_no = 0 AND period = 200) AS sma_200,
        any_value(value) FILTER (pass_no = 5 AND period = 9) AS ema_9,
        any_value(value) FILTER (pass_no = 5 AND period = 20) AS ema_20,
        any_value(value) FILTER (pass_no = 5 AND period = 50) AS ema_50,
        any_value(value) FILTER (pass_no = 5 AND period = 200) AS ema_200
    FROM {{iterated_averages}} GROUP BY ticker, n
)
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
    capital_gains, sector, sma_20, sma_50, sma_200, ema_9, ema_20, ema_50, ema_200
FROM {{numbered_bars}} JOIN averages USING (ticker, n) LEFT JOIN {{ticker_details}} USING (ticker)
