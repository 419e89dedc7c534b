SELECT ticker, count(change_pct) AS change_count, stddev_samp(change_pct) AS volatility_pct,
    row_number() OVER (ORDER BY round(volatility_pct, 8) DESC, ticker) AS volatility_rank
FROM {{numbered_bars}} WHERE year(trade_date) = 2024 GROUP BY ticker HAVING change_count >= 2
