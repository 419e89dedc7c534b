SELECT ticker, count(*) AS record_count, greatest(count(*) - 19, 0) AS rows_with_sma,
    greatest(count(*) - 13, 0) AS rows_with_rsi, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM {{clean_bars}} GROUP BY ticker
