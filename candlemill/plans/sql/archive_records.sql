-- The distinct archive rows in the columns of the union view.
SELECT DISTINCT ticker, (bar_time AT TIME ZONE 'UTC')::DATE AS trade_date,
    open_price, high_price, low_price, close_price, volume,
    TRY_CAST(regexp_extract(dividends, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS dividends,
    TRY_CAST(regexp_extract(stock_splits, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS stock_splits,
    NULL::DOUBLE AS sma_20, NULL::DOUBLE AS ema_20, sector
FROM archive_bars
