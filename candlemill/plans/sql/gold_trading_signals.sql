SELECT i.ticker, i.trade_date, market_extreme, company_name, i.close_price, volume, sma_20, rsi, macd, bb_upper, bb_lower,
    e.close_price AS benchmark_close,
    avg(i.close_price) OVER (PARTITION BY i.ticker) AS avg_stock_close,
    avg(volume) OVER (PARTITION BY i.ticker) AS avg_stock_volume,
    avg(i.close_price) OVER () AS avg_market_close,
    100 * (i.close_price - avg_stock_close) / avg_stock_close AS stock_deviation,
    100 * (i.close_price - avg_market_close) / avg_market_close AS market_deviation,
    CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold' ELSE 'Neutral' END AS rsi_signal,
    CASE WHEN i.close_price > bb_upper + 1e-9 * i.close_price THEN 'Above Upper Band'
        WHEN i.close_price < bb_lower - 1e-9 * i.close_price THEN 'Below Lower Band' ELSE 'Within Bands' END AS bb_signal
FROM {{indicator_table}} i JOIN {{monthly_market_extremes}} e ON date_trunc('month', i.trade_date) = e.month_start
