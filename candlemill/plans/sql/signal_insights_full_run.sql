SELECT ticker, company_name, count(*) AS record_count, min(trade_date) AS earliest_date, max(trade_date) AS latest_date,
    avg(stock_deviation) AS avg_stock_deviation, avg(market_deviation) AS avg_market_deviation,
    count(*) FILTER (rsi_signal = 'Overbought') AS overbought_count,
    count(*) FILTER (rsi_signal = 'Oversold') AS oversold_count,
    count(*) FILTER (bb_signal <> 'Within Bands') AS volatility_events,
    CASE WHEN abs(avg_stock_deviation) < 5 THEN 'stable' ELSE 'moving' END AS stability_label,
    CASE WHEN avg_market_deviation > 0 THEN 'above' ELSE 'below' END AS market_label,
    CASE WHEN overbought_count > 2 * oversold_count THEN 'upward'
        WHEN oversold_count > 2 * overbought_count THEN 'downward' END AS momentum_label,
    CASE WHEN volatility_events > 300 THEN 'high' ELSE 'manageable' END AS volatility_label
FROM {{gold_trading_signals}} GROUP BY ticker, company_name
