SELECT ticker, trade_date AS last_date, close_price AS last_close, count(*) OVER (PARTITION BY ticker) AS bar_count,
    daily_return_pct, cumulative_return_pct, sma_20, ema_20
FROM {{return_history}} QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
